"""Allow or block pages by host and path rules, without joining the pages to the rules.

A URL's candidate keys are the rules that could match it: its host or a parent domain, followed by a path prefix. One
Bloom filter cascade, built over the keys of all pages, identifies exactly which keys are rules; a second identifies the
block rules. Applying the rules is then a projection. Only built-in Spark functions are used.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.bloom_cascade import BloomCascade
from wardlight.llm.columns import lower_ascii, unpack_row, pack_row
from wardlight.llm.tables import materialise

ALLOW, BLOCK = "allow", "block"
# Keeps a cascade within its size limit for a universe of up to a trillion keys.
RULES_PER_PASS = 3_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict string, host string, path string>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the resulting ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``, which is empty, null or starts with a slash. A rule matches its
    host and all subdomains when its path is a prefix of the URL's. The longest rule takes precedence, then the longer
    host, and a rule listed with both verdicts blocks. Rules without a host or a known verdict are ignored. More than
    ``rules_per_pass`` rules are hash-partitioned, and each partition gets its own cascades and pass over the pages.

    An unmatched page gets a null rule and ``default_verdict``. So does a URL that is null or lacks ``://``, whose host
    and path are empty. Each row is evaluated independently, including duplicates.
    """
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        "verdict",
        lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rules = rules.withColumn("key", F.concat("host", "path"))
    size_aggs = F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(
        F.length("path")
    )
    num_rules, label_counts, path_lengths = rules.agg(F.count("*"), *size_aggs).first()

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.select(
        pack_row(), lower_ascii(host).alias("host"), path.alias("path")
    )
    parsed_df = parsed_df.withColumn(
        "keys", _keys(sorted(label_counts), sorted(path_lengths))
    )

    num_passes = max(1, math.ceil(num_rules / rules_per_pass))
    for pass_idx in range(num_passes):
        pass_rules = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_idx
        )
        parsed_df = materialise(parsed_df) if pass_idx else parsed_df
        best_match = _best_rule(
            pass_rules, parsed_df.select(F.explode("keys").alias("key"))
        )
        parsed_df = parsed_df.withColumn(
            "best", F.greatest("best", best_match) if pass_idx else best_match
        )
    verdict = F.coalesce("best.verdict", F.lit(default_verdict))
    return unpack_row(
        parsed_df, F.struct("host", "path", "best.rule", verdict.alias("verdict"))
    )


def _best_rule(rules: DataFrame, universe: DataFrame) -> Column:
    """Return the best rule among a page's ``keys`` as a struct that sorts by precedence, or null if none matches."""
    rule_filter = BloomCascade.build(rules, universe)
    block_filter = BloomCascade.build(rules.filter(F.col("verdict") == BLOCK), rules)

    def match_rule(key: Column, index: Column) -> Column:
        verdict = F.when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        precedence = F.length(key).alias("size"), index.alias("place")
        return F.when(
            rule_filter.contains(key),
            F.struct(*precedence, key.alias("rule"), verdict.alias("verdict")),
        )

    return F.array_max(F.transform("keys", match_rule))


def _keys(label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Build candidate keys for the host label counts and path lengths used by the rules. Longer hosts come later."""
    domains = F.array(
        *(F.substring_index("host", ".", -count) for count in label_counts)
    ).cast("array<string>")
    paths = F.array(*(F.substring("path", 1, length) for length in path_lengths)).cast(
        "array<string>"
    )
    return F.flatten(
        F.transform(
            F.array_distinct(domains),
            lambda domain: F.transform(
                F.array_distinct(paths), lambda path: F.concat(domain, path)
            ),
        )
    )
