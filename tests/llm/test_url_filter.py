from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import run_sql, count_by_columns, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows
from wardlight.llm import jobs, jobs_sql
from wardlight.llm.bloom_cascade import BloomCascade
from wardlight.llm.url_filter import apply_url_rules, build_rules_df


def make_pages_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000).select(
        "id", F.concat(F.lit("host"), "id").alias("key")
    )
    cascade = BloomCascade.build(
        universe_df.filter("id % 13 = 0"), universe_df.union(universe_df)
    )
    misclassified_df = universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 13 == 0)
    )
    assert len(cascade.levels) >= 3 and misclassified_df.count() == 0
    assert (
        universe_df.filter("id % 13 > 0")
        .filter(cascade.levels[0].may_hold(F.col("key")))
        .count()
        > 0
    )
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 40_000 / 13


def test_cascade_exceeding_max_bytes_raises(spark):
    keys_df = spark.range(1000).toDF("key")
    with pytest.raises(ValueError, match="more than 64 bytes"):
        BloomCascade.build(keys_df, keys_df, max_bytes=64)


@pytest.mark.parametrize("rules_per_pass", [100, 2])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    expected = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/es/#y",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?next=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://net/fr/é\n", "net", "/fr/é\n", "net/fr/", "block"),
        ("x://net/fr/é\n", "net", "/fr/é\n", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            f"http://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row[0] for row in expected]), ["host", "keys", "row"]
    )
    result_df = apply_url_rules(
        pages_df, build_rules_df(spark, jobs.URL_RULES), rules_per_pass=rules_per_pass
    )
    assert count_by_columns(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert set(count_by_columns(result_df, "keys", "row")) == {("mine", "mine")}


def test_tie_breaking_and_malformed_rules(spark):
    rules = [
        ("allow", "b.org", "/xy"),
        ("block", "a.b.org", "/"),
        ("allow", "C.org", None),
        ("block", "c.org", ""),
        ("allow", None, "/"),
        ("maybe", "d.org", "/"),
    ]
    urls = ["x://a.b.org/xy", "x://c.org", "x://d.org/", "x://b.org/xyz"]
    result_df = apply_url_rules(
        make_pages_df(spark, urls),
        make_df(spark, rules, "verdict string, host string, path string"),
        "block",
    )
    expected = [
        ("a.b.org/", "block"),
        ("c.org", "block"),
        (None, "block"),
        ("b.org/xy", "allow"),
    ]
    assert count_by_columns(result_df, "url", "rule", "verdict") == Counter(
        (url, *outcome) for url, outcome in zip(urls, expected)
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), build_rules_df(spark, jobs.URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        make_pages_df(spark, ["x://a.b/"]), build_rules_df(spark, [])
    )
    assert count_by_columns(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}


def test_verdicts_match_reference_sql_without_join_or_shuffle(spark, data_dir):
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(term in plan for term in ("Join", "Exchange", "Python", "html"))
    assert_same_rows(
        collect_rows(verdicts_df), run_sql(jobs_sql.URL_VERDICTS, data_dir)
    )
