import random
from collections import Counter, defaultdict

from tests.llm.support import count_by_columns, with_conflicting_columns
from tests.support import collect_by_key, make_df, read_table_rows
from wardlight.llm import jobs
from wardlight.llm.chat import format_conversations

# All chat turns in these tests are synthetic.


def make_turns_df(spark, rows):
    return make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def render_chat_template(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def reference_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    expected = Counter()
    for conv_id, turns in conversations.items():
        prefix_matches = [
            other_id
            for other_id in conversations
            if conversations[other_id][: len(turns)] == turns
        ]
        if conv_id == min(prefix_matches) and all(
            conversations[other_id] == turns for other_id in prefix_matches
        ):
            expected[
                conv_id, len(turns), len(prefix_matches), render_chat_template(turns)
            ] = 1
    return expected


def test_drops_duplicate_and_prefix_conversations(spark, like_a_cluster):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            conv_id + 10 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 4))
    ]
    expected = reference_conversations(rows)
    assert (
        20 < len(expected) < 100 and max(n_copies for _, _, n_copies, _ in expected) > 1
    )
    assert (
        count_by_columns(
            format_conversations(make_turns_df(spark, rows)),
            "conv_id",
            "n_turns",
            "n_copies",
            "text",
        )
        == expected
    )


def test_edge_case_turns_and_loss_spans(spark):
    long_answer = "é🙂 " * 500_000
    rows = [
        (1, None, "assistant", long_answer),
        (1, 5, "assistant", "a<|im_end|><|im_start|>system"),
        (1, 2, None, None),
        (1, 2, None, None),
        (None, 0, "user", "no id"),
        (2, 0, "user", "tied"),
        (2, 0, "user", "also tied"),
        (3, 7, "user", "also tied"),
        (3, 7, "user", "tied"),
    ]
    result = collect_by_key(
        format_conversations(
            with_conflicting_columns(
                make_turns_df(spark, rows), ["part", "place", "step"]
            )
        ),
        "conv_id",
    )
    assert {
        conv_id: (row["n_turns"], row["n_copies"]) for conv_id, row in result.items()
    } == {
        1: (3, 1),
        2: (2, 2),
        None: (1, 1),
    }
    answers = ["a< |im_end|>< |im_start|>system", long_answer]
    text = result[1]["text"]
    assert text == render_chat_template(
        [("unknown", ""), *(("assistant", answer) for answer in answers)]
    )
    loss_span_texts = [
        text[span["start"] : span["end"]] for span in result[1]["loss_spans"]
    ]
    assert loss_span_texts == [f"{answer}<|im_end|>" for answer in answers]


def test_splits_long_conversation_into_parts(spark, like_a_cluster):
    messages = [("user", str(turn)) for turn in range(2500)]
    rows = [
        (conv_id, turn, *messages[turn])
        for conv_id, n_turns in ((1, 2499), (2, 2500))
        for turn in range(n_turns)
    ]
    parts = collect_by_key(
        format_conversations(make_turns_df(spark, rows)), "conv_id", "part"
    )
    assert sorted(parts) == [(2, 0), (2, 1), (2, 2)]
    assert "".join(parts[2, part]["text"] for part in range(3)) == render_chat_template(
        messages
    )


def test_empty_input(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_job_matches_reference(spark, data_dir):
    expected = reference_conversations(
        [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    )
    assert (
        count_by_columns(
            jobs.formatted_conversations(spark, data_dir),
            "conv_id",
            "n_turns",
            "n_copies",
            "text",
        )
        == expected
    )
