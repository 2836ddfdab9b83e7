"""Save and load fitted preprocessors and trained models."""

from collections.abc import Mapping
from dataclasses import asdict, fields, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import safe_divide
from wardlight.operators.bundles import LEAF, Bundle
from wardlight.operators.predictor import Predictor
from wardlight.operators.preprocessing import Preprocessor
from wardlight.operators.registry import get_champion_entry
from wardlight.operators.reshape import union_all
from wardlight.operators.training import FlatTreeModel, Forest, LinearModel, TreeModel
from wardlight.session import run_concurrently
from wardlight.sources.storage import Location
from wardlight.sources.tables import create_df_from_records

PREPROCESSOR_FILE = "preprocessor.json"
MODEL_CARD_FILE = "model.json"
_FLAT_TREES_FILE = "trees.parquet"
_FLAT_TREES_SCHEMA = (
    "tree int, feature array<bigint>, threshold array<double>, left array<bigint>, right array<bigint>, "
    "value array<double>, cover array<double>, gain array<double>"
)
_ENSEMBLE_CLASSES = {
    "forest": RandomForestClassificationModel,
    "boosted": RandomForestRegressionModel,
}


def save_preprocessor(preprocessor: Preprocessor, folder: Location) -> None:
    """Save a fitted preprocessor to a folder as a single JSON file."""
    (folder / PREPROCESSOR_FILE).write_json(preprocessor.to_document())


def load_preprocessor(folder: Location) -> Preprocessor:
    """Load a fitted preprocessor from a folder."""
    return Preprocessor.from_document((folder / PREPROCESSOR_FILE).read_json())


def save_predictor(predictor: Predictor, folder: Location, **metadata: object) -> None:
    """Atomically save a model, its preprocessor and a model card of settings and extra metadata, such as metrics."""
    model = predictor.model

    def write_artifacts(path: str) -> None:
        staging_folder = Location(folder.spark, path)
        if isinstance(model, LinearModel):
            card = asdict(model)
        else:
            _save_trees(model, staging_folder)
            card = {
                "settings": model.settings,
                "features": model.features,
                "n_trees": model.n_trees,
            }
        save_preprocessor(predictor.preprocessor, staging_folder)
        (staging_folder / MODEL_CARD_FILE).write_json(
            {"kind": model.kind, **metadata, **card}
        )

    folder.publish(write_artifacts)


def load_predictor(folder: Location) -> Predictor:
    """Load a predictor saved by ``save_predictor``."""
    card = (folder / MODEL_CARD_FILE).read_json()
    if card["kind"] == LinearModel.kind:
        model = LinearModel(
            **{field.name: card[field.name] for field in fields(LinearModel)}
        )
    elif (folder / _FLAT_TREES_FILE).exists():
        model = FlatTreeModel(
            card["kind"], card["settings"], card["features"], _load_flat_trees(folder)
        )
    else:
        loaders = (
            partial(_ENSEMBLE_CLASSES[card["kind"]].load, part.path)
            for part in (folder / "trees").children()
        )
        model = TreeModel(
            card["kind"],
            card["settings"],
            card["features"],
            run_concurrently(folder.spark, loaders),
        )
    return Predictor(load_preprocessor(folder), model)


def load_bundle(folder: Location) -> Bundle:
    """Load any saved model as a bundle for serving and explanations, using its ``kind`` as a placeholder version."""
    card = (folder / MODEL_CARD_FILE).read_json()
    if card["kind"] == LinearModel.kind:
        kwargs = {"bias": card["bias"], "weights": card["weights"]}
    else:
        kwargs = {
            "bias": 0.0,
            "trees": _load_bundle_trees(folder, card),
            "in_log_odds": card["kind"] != Forest.kind,
        }
    kwargs |= {"version": card["kind"], "preprocessor": load_preprocessor(folder)}
    num_features = len(card["features"])
    return Bundle(
        card["features"], [0.0] * num_features, [1.0] * num_features, **kwargs
    )


def load_version(spark: SparkSession, entry: Row) -> Bundle:
    """Load the model for an ``unpack_artifacts`` row, from its inline bundle or the saved predictor it references."""
    if not entry.predictor:
        return Bundle.from_entry(entry)
    folder = Location(spark, entry.predictor)
    if not (folder / MODEL_CARD_FILE).exists():
        raise FileNotFoundError(
            f"Version {entry.version} of {entry.model_name!r} is missing from {folder.path}"
        )
    return replace(
        load_bundle(folder), version=entry.version, training_stays=entry.training_stays
    )


def load_champion(registry_df: DataFrame, model_name: str) -> Bundle:
    """Load the champion version of a registered model."""
    return load_version(
        registry_df.sparkSession, get_champion_entry(registry_df, model_name)
    )


def _save_trees(model: TreeModel | FlatTreeModel, folder: Location) -> None:
    if isinstance(model, FlatTreeModel):
        records = (
            {"tree": tree_id, **tree} for tree_id, tree in enumerate(model.trees)
        )
        create_df_from_records(folder.spark, records, _FLAT_TREES_SCHEMA).write.parquet(
            (folder / _FLAT_TREES_FILE).path
        )
    else:
        run_concurrently(
            folder.spark,
            (
                partial(part.save, _tree_part_path(folder, i))
                for i, part in enumerate(model.parts)
            ),
        )


def _load_flat_trees(folder: Location) -> list[dict[str, np.ndarray]]:
    table = (
        folder.spark.read.parquet((folder / _FLAT_TREES_FILE).path)
        .toArrow()
        .sort_by("tree")
        .drop_columns("tree")
    )
    return [
        {name: table[name][i].values.to_numpy() for name in table.column_names}
        for i in range(len(table))
    ]


def _load_bundle_trees(folder: Location, card: Mapping) -> list[dict[str, list]]:
    """Collect the saved tree nodes in bundle format. The node count is bounded by the model's hyperparameters."""
    if (folder / _FLAT_TREES_FILE).exists():
        return [
            {name: tree[name].tolist() for name in tree if name != "gain"}
            for tree in _load_flat_trees(folder)
        ]
    if card["kind"] == Forest.kind:
        negatives, positives = (F.get("impurityStats", label) for label in (0, 1))
        node_value = safe_divide(positives, negatives + positives) / card["n_trees"]
    else:
        node_value = card["settings"]["learning_rate"] * F.col("prediction")
    is_split = F.col("leftChild") != LEAF
    part_dfs = (
        folder.spark.read.parquet((part / "data").path).select(
            F.lit(part.name).alias("part"), "treeID", "nodeData.*"
        )
        for part in (folder / "trees").children()
    )
    node_columns = {
        "feature": F.when(is_split, F.col("split.featureIndex")).otherwise(LEAF),
        "threshold": F.when(
            is_split, F.get("split.leftCategoriesOrThreshold", 0)
        ).otherwise(0.0),
        "left": F.col("leftChild"),
        "right": F.col("rightChild"),
        "value": node_value,
        "cover": F.col("rawCount"),
    }
    sort_columns = ["part", "treeID", "id"]
    nodes = (
        union_all(part_dfs)
        .withColumns(node_columns)
        .select(*sort_columns, *node_columns)
        .toArrow()
    )
    nodes = nodes.sort_by([(name, "ascending") for name in sort_columns])
    tree_offsets = np.flatnonzero(nodes["id"].to_numpy() == 0)[1:]
    arrays_by_tree = zip(
        *(np.split(nodes[name].to_numpy(), tree_offsets) for name in node_columns)
    )
    return [
        {name: values.tolist() for name, values in zip(node_columns, tree)}
        for tree in arrays_by_tree
    ]


def _tree_part_path(folder: Location, part_index: int) -> str:
    return (folder / "trees" / f"part-{part_index:03d}").path
