"""Text quality filtering based on tokenisation statistics under public vocabularies.

Prose in a given language has a typical tokenisation profile. Symbol runs, all-caps text, menus and encoded data need
more tokens per character, corrupted text triggers byte fallback, and repetition lowers token entropy. The three
metrics are computed in a single pass, and their accepted ranges are fitted on the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    Texts,
    run_start_mask,
    map_text_batches,
    segment_indices,
    scramble,
    broadcast_with_code,
    window_hashes,
)
from wardlight.llm.columns import unpack_row, pack_row, with_struct_fields
from wardlight.llm.tables import materialise
from wardlight.llm.vocabularies import Vocabulary, flatten_tokens
from wardlight.operators.joins import join_lookup

QUALITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
# Unicode scripts that get their own bands. Letters of any other script count as "Other".
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Latin",
    "Myanmar",
    "Tamil",
    "Telugu",
    "Thai",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_MINHASH_SHINGLE_TOKENS = 8
# Character class ids: neutral, whitespace and symbol, followed by one per script.
_NEUTRAL, _SPACE, _SYMBOL, _FIRST_SCRIPT = range(4)
_SCRIPT_NAMES = ("Other", *SCRIPTS)
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "chars_per_token double, fallback_share double, token_entropy double, family bigint"
)


@dataclass(frozen=True)
class BandWidth:
    """Width of an accepted band, which extends ``reach`` interquartile ranges (IQRs) beyond the quartiles.

    For groups with little variance, the IQR is floored at ``least_share`` times the median plus ``least_range``.
    """

    reach: float = 3.0
    least_share: float = 0.02
    least_range: float = 0.01


def compute_text_metrics(
    docs_df: DataFrame, vocabulary_files: Sequence[str]
) -> DataFrame:
    """Add counts and tokeniser fertility metrics for each full text, splitting words on ASCII whitespace.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram). ``script`` is the dominant script.
    ``chars_per_token``, ``fallback_share`` and ``token_entropy`` (in bits) are averaged over the vocabularies.
    ``family`` is a MinHash of token shingles, shared by exact duplicates and most near-duplicates.

    Rows are processed independently. Null, empty and blank texts get all zeros; ``script`` is null without letters.
    """
    calculator = broadcast_with_code(
        docs_df.sparkSession,
        _TextMetricsCalculator([Vocabulary.load(path) for path in vocabulary_files]),
    )
    return with_struct_fields(
        docs_df,
        map_text_batches(
            lambda texts: calculator.value.measure(texts), _METRICS_SCHEMA
        ),
    )


def fit_bands(
    metrics_df: DataFrame, language: str | None = "lang", width: BandWidth = BandWidth()
) -> DataFrame:
    """Fit the accepted ``low`` and ``high`` bounds of each metric for every ``peers`` group, using all documents.

    Documents are grouped by language (the column named by ``language``, if given and not null), by script, and by word
    count to within a factor of two, since short texts have lower entropy and higher variance. Each ``family`` counts
    once; otherwise a heavily duplicated text would narrow the band around its own values. Quartiles are exact to two
    decimals, so a group of any size is aggregated in bounded memory.
    """
    families_df = metrics_df.groupBy(_peer_group_key(language), "family").agg(
        F.min(F.struct("word_chars", *QUALITY_METRICS)).alias("one")
    )

    def compute_band(metric: str) -> Column:
        quartiles = F.percentile(F.round(metric, 2), [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] for i in range(3))
        margin = width.reach * F.greatest(
            q3 - q1, width.least_share * median + width.least_range
        )
        # Entropy has no upper bound: a rich vocabulary is fine, and the other two metrics already catch random data.
        high = F.lit(math.inf) if metric == "token_entropy" else q3 + margin
        return F.struct((q1 - margin).alias("low"), high.alias("high")).alias(metric)

    return materialise(
        families_df.select("peers", "one.*")
        .groupBy("peers")
        .agg(*map(compute_band, QUALITY_METRICS))
    )


def evaluate_quality(
    metrics_df: DataFrame,
    bands_df: DataFrame,
    language: str | None = "lang",
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add ``base_failed`` (too few words, or too many repeated), ``outside`` (the out-of-band metrics) and ``kept``.

    ``bands_df`` may be fitted on this corpus or on a trusted one. Bounds are inclusive. If a peer group has no band,
    only the base rules apply. Null and empty texts fail the base rules. Duplicate rows get the same result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    keyed_df = metrics_df.select(
        pack_row(), _peer_group_key(language), base_failed.alias("base_failed")
    )
    violations = (
        F.when(
            ~F.col("row")[name].between(F.col(name)["low"], F.col(name)["high"]), name
        )
        for name in QUALITY_METRICS
    )
    evaluated_df = join_lookup(keyed_df, bands_df, ["peers"], "left").withColumn(
        "outside", F.array_compact(F.array(*violations))
    )
    passes_checks = ~F.col("base_failed") & (F.size("outside") == 0)
    return unpack_row(
        evaluated_df, F.struct("base_failed", "outside", passes_checks.alias("kept"))
    )


def _peer_group_key(language: str | None) -> Column:
    return F.struct(
        (F.col(language) if language else F.lit(None)).cast("string").alias("language"),
        "script",
        F.floor(F.log2(F.col("n_words") + 1)).alias("size_class"),
    ).alias("peers")


class _TextMetricsCalculator:
    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self.vocabularies = vocabularies
        self.classes = _character_classes()

    def measure(self, texts: Texts) -> dict[str, object]:
        class_counts = np.array([self._class_counts(text) for text in texts.decoded()])
        word_chars = class_counts.sum(axis=1) - class_counts[:, _SPACE]
        script_counts = class_counts[:, _FIRST_SCRIPT:]

        words = texts.words()
        encoded = words.spellings.to_arrow().dictionary_encode()
        fertility = []
        for vocabulary in self.vocabularies:
            ids, offsets = flatten_tokens(
                vocabulary.memo.tokens(encoded.dictionary).take(encoded.indices),
                words.bounds,
            )
            fertility.append(
                _compute_fertility_metrics(
                    ids, offsets, word_chars, vocabulary.is_fallback
                )
            )
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": word_chars,
            "n_symbols": class_counts[:, _SYMBOL],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_words(
                encoded.indices.to_numpy(), words.bounds
            ),
            "script": [
                _SCRIPT_NAMES[counts.argmax()] if counts.any() else None
                for counts in script_counts
            ],
            **dict(zip(QUALITY_METRICS, np.mean(fertility, axis=0))),
            "family": _compute_minhashes(ids, offsets),
        }

    def _class_counts(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return np.bincount(
            self.classes.take(code_points), minlength=_FIRST_SCRIPT + len(_SCRIPT_NAMES)
        )


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(0x110000, _NEUTRAL, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = [
        r"[\x20\x09-\x0D]",
        f"[{regex.escape(SYMBOLS)}]",
        r"\p{L}",
        *(rf"\p{{{name}}}" for name in SCRIPTS),
    ]
    for class_id, pattern in enumerate(patterns, _SPACE):
        for match in regex.finditer(pattern + "+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


def _compute_fertility_metrics(
    ids: np.ndarray,
    offsets: np.ndarray,
    word_chars: np.ndarray,
    is_fallback: np.ndarray,
) -> np.ndarray:
    """Compute the three quality metrics for one vocabulary, returning one row per metric."""
    n_texts = len(word_chars)
    n_tokens = np.maximum(np.diff(offsets), 1)
    pairs, counts = np.unique(segment_indices(offsets) << 32 | ids, return_counts=True)
    text_idx = pairs >> 32
    token_ids = pairs & 0xFFFFFFFF
    frequencies = counts / n_tokens[text_idx]
    return np.array(
        [
            word_chars / n_tokens,
            np.bincount(text_idx, counts * is_fallback[token_ids], n_texts) / n_tokens,
            np.bincount(text_idx, frequencies * np.log2(1 / frequencies), n_texts),
        ]
    )


def _compute_minhashes(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    shingle_hashes = window_hashes(scramble(ids), _MINHASH_SHINGLE_TOKENS).view(
        np.int64
    )
    return [
        (
            shingle_hashes[start : end - _MINHASH_SHINGLE_TOKENS + 1].min()
            if end - start >= _MINHASH_SHINGLE_TOKENS
            else ids[start:end].sum()
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by n-grams repeated within each text. Hash matches are verified against the word ids."""
    text_idx = segment_indices(offsets)
    word_ids = text_idx << 32 | word_ids
    starts = np.flatnonzero(
        text_idx[: 1 - REPEAT_WINDOW] == text_idx[REPEAT_WINDOW - 1 :]
    )
    hashes = window_hashes(scramble(word_ids), REPEAT_WINDOW)[starts]
    order = hashes.argsort()
    starts = starts[order][_is_duplicate(run_start_mask(hashes[order]))]

    columns = [word_ids[starts + shift] for shift in range(REPEAT_WINDOW)]
    order = np.lexsort(columns)
    starts = starts[order][
        _is_duplicate(
            np.any([run_start_mask(column[order]) for column in columns], axis=0)
        )
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return np.bincount(text_idx[is_repeated], minlength=len(offsets) - 1)


def _is_duplicate(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))
