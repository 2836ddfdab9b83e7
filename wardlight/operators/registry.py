"""Operations on the model registry table: champion lookup, version registration and promotion."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.numbers import parse_number_sql
from wardlight.functions.sqltext import constant
from wardlight.operators.bundles import unpack_artifacts

CHAMPION = "champion"
PROMOTION_METRIC = "pr_auc"


def get_champion_entry(registry: DataFrame, model_name: str) -> Row:
    """Return the unpacked entry for the model's latest champion version, falling back to its latest version."""
    is_champion = F.col("alias").eqNullSafe(CHAMPION)
    selected_df = (
        registry.filter(F.col("model_name") == model_name)
        .orderBy(is_champion.desc(), _version_number().desc())
        .limit(1)
    )
    entry = unpack_artifacts(selected_df).first()
    if entry is None:
        raise LookupError(f"The registry has no version of {model_name!r}")
    return entry


def promotion_decisions(registry: DataFrame, margin: float = 0.0) -> DataFrame:
    """Decide for each model whether its latest version improves on the incumbent's metric by more than ``margin``.

    The incumbent is the champion or, if no version has that alias yet, the version in the Production stage.
    """
    logged_metric = F.col("run_metrics")[PROMOTION_METRIC]
    metric = F.coalesce(
        F.expr(parse_number_sql(f"tags['{PROMOTION_METRIC}']")),
        F.when(~F.isnan(logged_metric), logged_metric),
    )
    entry = F.struct(
        _version_number().alias("number"), "version", metric.alias("metric")
    )
    comparison_df = registry.groupBy("model_name").agg(
        F.max(entry).alias("newest"),
        F.coalesce(
            F.max(F.when(F.col("alias") == CHAMPION, entry)),
            F.max(F.when(F.col("stage") == "Production", entry)),
        ).alias("serving"),
    )
    candidate = F.col("newest.version")
    incumbent = F.col("serving.version")
    candidate_metric = F.col("newest.metric")
    decision = (
        F.when(candidate == incumbent, "already_champion")
        .when(candidate_metric.isNull(), "no_metric")
        .when(
            incumbent.isNull()
            | (candidate_metric > F.coalesce("serving.metric", F.lit(0.0)) + margin),
            "promote",
        )
        .otherwise("keep")
    )
    return comparison_df.select(
        "model_name",
        candidate.alias("candidate"),
        incumbent.alias("incumbent"),
        candidate_metric.alias("candidate_metric"),
        F.col("serving.metric").alias("incumbent_metric"),
        decision.alias("decision"),
        F.when(decision == "promote", candidate).otherwise(incumbent).alias("champion"),
    )


def apply_decisions(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Assign the champion alias to each selected version and clear it from that model's other versions."""
    champions = decisions.select("model_name", "champion")
    should_clear_alias = F.col("champion").isNotNull() & (F.col("alias") == CHAMPION)
    alias = (
        F.when(F.col("version") == F.col("champion"), CHAMPION)
        .when(should_clear_alias, None)
        .otherwise(F.col("alias"))
    )
    return (
        registry.join(champions, "model_name", "left")
        .withColumn("alias", alias)
        .select(*registry.columns)
    )


def with_new_version(
    registry: DataFrame, model_name: str, run_id: str, metric: float, artifact: Mapping
) -> DataFrame:
    """Append the model's next version to the registry, unless ``run_id`` has already registered one."""
    version_stats = registry.filter(F.col("model_name") == model_name).agg(
        F.max(_version_number()).alias("highest"),
        F.count_if(F.col("tags")["run"] == run_id).alias("from_this_run"),
    )
    new_version = version_stats.filter(F.col("from_this_run") == 0).select(
        F.lit(model_name).alias("model_name"),
        (F.coalesce("highest", F.lit(0)) + 1).cast("string").alias("version"),
        F.lit(None).cast("string").alias("alias"),
        F.lit("None").alias("stage"),
        constant({"run": run_id}).alias("tags"),
        constant({PROMOTION_METRIC: metric}).alias("run_metrics"),
        F.lit(json.dumps(artifact)).alias("artifact"),
    )
    return registry.unionByName(new_version)


def _version_number() -> Column:
    """Cast the version string to a number so that 10 sorts after 9."""
    return F.col("version").cast("decimal(37, 0)")
