"""Train class-balanced classifiers with Spark ML.

Input rows have a ``label`` and a ``features`` array of preprocessed values. ``Logistic``, ``Forest`` and ``Boosting``
hold a learner's hyperparameters; each is fitted on a ``LearningSet`` and returns a ``TrainedModel``.

Spark ML re-bins the rows for every subforest and boosting step, and each of its tasks shuffles one object per node.
For datasets that span multiple tasks, trees are therefore grown with the same algorithm on pre-binned rows.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.numbers import DEFAULT_SEED, dot_product, sigmoid
from wardlight.functions.sqltext import constant_sql
from wardlight.operators.binned_boosting import STEPS_PER_CHECKPOINT, Booster
from wardlight.operators.binned_forest import grow_grove
from wardlight.operators.binned_rows import BinnedRows, binned_rows
from wardlight.operators.bundles import Bundle
from wardlight.operators.matrix_scoring import tree_margin
from wardlight.session import run_concurrently
from wardlight.sources.storage import materialize

# Every level of every tree merges statistics from all tasks, so prefer a few large partitions.
ROWS_PER_TASK = 50_000
# Train this many independent subforests concurrently to keep the cluster busy between each subforest's passes.
_NUM_SUBFORESTS = 8
# On pre-binned rows, a task holds the histograms of at most this many trees.
_TREES_PER_SUBFOREST = 64
# Pre-binned training aggregates a whole level at once. Deeper trees fall back to Spark ML, which batches each level.
_MAX_BINNED_DEPTH = 12
# A principal component that explains less than this fraction of the variance is rounding noise from collinearity.
_EIGENVALUE_TOLERANCE = 1e-12
# Spark ML takes the minimum leaf weight as a fraction of the total weight, which must be below 0.5.
_MAX_LEAF_FRACTION = 0.499
# Negative gradient and Hessian of a row's log loss. The Hessian floor bounds their ratio, the Newton step, to [-4, 4].
_RESIDUAL_SQL = "(label - 1 / (1 + exp(-_margin)))"
_HESSIAN_SQL = f"greatest(0.5D / (1 + cosh(_margin)), abs({_RESIDUAL_SQL}) / 4, 1e-12)"

_ML_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "weightCol": "_weight",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class LearningSet:
    """Materialized training rows and held-out rows for early stopping, each with balanced class weights."""

    rows: DataFrame
    features: Sequence[str]
    n_train: int
    n_held_out: int
    binned_by_seed: Mapping[int, BinnedRows] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        train: DataFrame,
        features: Sequence[str],
        validation: DataFrame | None = None,
    ) -> "LearningSet":
        """Partition and sort the rows by a hash of their id, so seeded fits are reproducible for any input layout.

        The id consists of all columns other than ``features``.
        """

        def tag_rows(df: DataFrame, held_out: bool) -> DataFrame:
            id_hash = F.xxhash64(*df.drop("features").columns)
            return df.select(
                "label",
                "features",
                F.lit(held_out).alias("_held_out"),
                id_hash.alias("_order"),
            )

        rows = tag_rows(train, False)
        if validation is not None:
            rows = rows.unionByName(tag_rows(validation, True))
        count_rows = rows.groupBy("_held_out", "label").count().collect()
        class_counts = Counter(
            {(held_out, label): count for held_out, label, count in count_rows}
        )
        negatives = class_counts[False, 0]
        positives = class_counts[False, 1]
        if not (negatives and positives):
            raise ValueError(
                f"Training needs both labels, but has {positives} positive and {negatives} negative rows"
            )
        n_train = negatives + positives
        weight = F.lit(None)
        for (held_out, label), count in class_counts.items():
            in_class = (F.col("_held_out") == held_out) & (F.col("label") == label)
            weight = F.when(
                in_class,
                (class_counts[held_out, 0] + class_counts[held_out, 1]) / (2 * count),
            ).otherwise(weight)
        partitioned_df = (
            rows.repartition(math.ceil(n_train / ROWS_PER_TASK), "_order")
            .sortWithinPartitions("_order")
            .select(
                "label",
                "_held_out",
                weight.alias("_weight"),
                array_to_vector("features").alias("_vector"),
            )
        )
        # This metadata saves Spark ML from scanning the rows to count classes and features before every fit.
        annotated_df = materialize(partitioned_df).withMetadata(
            "_vector", {"ml_attr": {"num_attrs": len(features)}}
        )
        annotated_df = annotated_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        return cls(
            annotated_df, list(features), n_train, class_counts.total() - n_train
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("_held_out"))

    def worth_binning(self, max_depth: int) -> bool:
        """Return whether trees of this depth should be trained on pre-binned rows."""
        return self.n_train > ROWS_PER_TASK and 0 < max_depth <= _MAX_BINNED_DEPTH

    @contextmanager
    def binned_for(
        self, learners: Sequence["Learner"], parallelism: int = 1
    ) -> Iterator["LearningSet"]:
        """Yield a copy of this set with the rows binned once per seed, shared by the learners that need binning."""
        tree_learners = (
            learner for learner in learners if isinstance(learner, Forest | Boosting)
        )
        seeds = {
            learner.seed
            for learner in tree_learners
            if self.worth_binning(learner.max_depth)
        }
        with ExitStack() as stack:
            binned = dict(self.binned_by_seed)
            for seed in seeds - binned.keys():
                binned[seed] = stack.enter_context(
                    binned_rows(self.rows, self.n_train, seed, parallelism)
                )
            yield replace(self, binned_by_seed=binned)


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression model, with its final objective (averaged over rows) and iteration count."""

    kind: ClassVar[str] = "logistic"
    settings: Mapping[str, object]
    features: Sequence[str]
    weights: Sequence[float]
    bias: float
    objective: float
    iterations: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        return df.withColumn(
            "score", sigmoid(self.bias + dot_product("features", self.weights))
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted forest or boosted model, stored as one Spark ML ensemble per subforest or boosting step."""

    kind: str
    settings: Mapping[str, object]
    features: Sequence[str]
    parts: Sequence[Model]

    @property
    def n_trees(self) -> int:
        return sum(part.getNumTrees for part in self.parts)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        scored_df = df.withColumns(
            {"_vector": array_to_vector("features"), "_margin": F.lit(0.0)}
        )
        if self.kind == Boosting.kind:
            for part in self.parts:
                scored_df = _apply_boosting_step(
                    scored_df, part, self.settings["learning_rate"]
                )
            score = sigmoid(F.col("_margin"))
        else:
            for part in self.parts:
                votes = (
                    F.col("_margin")
                    + part.getNumTrees * vector_to_array("_probability")[1]
                )
                scored_df = (
                    part.transform(scored_df)
                    .withColumn("_margin", votes)
                    .drop("_probability", "_raw", "_prediction")
                )
            score = F.col("_margin") / self.n_trees
        return scored_df.withColumn("score", score).drop("_vector", "_margin")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity gain."""
        gains = sum(
            part.getNumTrees * part.featureImportances.toArray() for part in self.parts
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))


@dataclass(frozen=True)
class FlatTreeModel:
    """A forest or boosted model trained on pre-binned rows. Trees use the bundle format plus a per-split ``gain``."""

    kind: str
    settings: Mapping[str, object]
    features: Sequence[str]
    trees: Sequence[Mapping[str, np.ndarray]]

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        n_features = len(self.features)
        in_log_odds = self.kind == Boosting.kind
        bundle = Bundle(
            self.features,
            [0.0] * n_features,
            [1.0] * n_features,
            0.0,
            trees=self.trees,
            in_log_odds=in_log_odds,
        )
        scored_df = df.withColumn("score", tree_margin(bundle, F.col("features")))
        return scored_df.withColumn("score", bundle.probability(F.col("score")))

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity gain, weighting all trees equally."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(
                gains, tree["feature"], tree["gain"] / (tree["gain"].sum() or 1.0)
            )
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))


TrainedModel = LinearModel | TreeModel | FlatTreeModel


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises ``0.5 * ||w||^2 + c * sum(weight * log_loss)``; the intercept is unpenalised.

    The model is fitted on the principal components of the features. The objective is invariant under rotation, and
    with decorrelated features the optimiser needs far fewer passes over the data.
    """

    kind: ClassVar[str] = LinearModel.kind
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-8

    def fit(self, data: LearningSet) -> LinearModel:
        pca = PCA(k=len(data.features), inputCol="_vector", outputCol="_rotated").fit(
            data.train
        )
        component_indices = np.flatnonzero(
            pca.explainedVariance.toArray() > _EIGENVALUE_TOLERANCE
        ).tolist()
        if not component_indices:
            raise ValueError("Training needs at least one feature that varies")
        slicer = VectorSlicer(
            inputCol="_rotated", outputCol="_vector", indices=component_indices
        )
        estimator = LogisticRegression(
            regParam=1 / (self.c * data.n_train),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = _fit(
            estimator, slicer.transform(pca.transform(data.train).drop("_vector"))
        )
        weights = pca.pc.toArray()[:, component_indices] @ model.coefficients.toArray()
        fit_stats = model.summary.objectiveHistory[-1], model.summary.totalIterations
        return LinearModel(
            asdict(self), data.features, weights.tolist(), model.intercept, *fit_stats
        )


@dataclass(frozen=True)
class Forest:
    """A random forest."""

    kind: ClassVar[str] = "forest"
    trees: int = 500
    max_depth: int = 10
    min_leaf_rows: int = 2
    seed: int = DEFAULT_SEED

    def fit(self, data: LearningSet) -> TreeModel | FlatTreeModel:
        if data.worth_binning(self.max_depth):
            return self._fit_binned(data)
        sizes = [
            len(range(i, self.trees, _NUM_SUBFORESTS))
            for i in range(min(_NUM_SUBFORESTS, self.trees))
        ]
        seeds = (
            np.random.default_rng(self.seed).integers(1 << 40, size=len(sizes)).tolist()
        )
        params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": "sqrt",
        }
        estimators = [
            RandomForestClassifier(numTrees=size, seed=seed, **params)
            for size, seed in zip(sizes, seeds)
        ]
        subforests = run_concurrently(
            data.rows.sparkSession,
            (partial(_fit, estimator, data.train) for estimator in estimators),
        )
        return TreeModel(self.kind, asdict(self), data.features, subforests)

    def _fit_binned(self, data: LearningSet) -> FlatTreeModel:
        seeds = (
            np.random.default_rng(self.seed).integers(1 << 40, size=self.trees).tolist()
        )
        class_weights = [
            weight
            for _, weight in sorted(
                data.train.select("label", "_weight").distinct().collect()
            )
        ]
        params = (class_weights, self.max_depth, self.min_leaf_rows, self.trees)
        n_subforests = math.ceil(self.trees / _TREES_PER_SUBFOREST)
        with data.binned_for([self]) as binned:
            rows = binned.binned_by_seed[self.seed]
            jobs = (
                partial(grow_grove, rows, seeds[i::n_subforests], *params)
                for i in range(n_subforests)
            )
            subforests = run_concurrently(data.rows.sparkSession, jobs)
        return FlatTreeModel(
            self.kind,
            asdict(self),
            data.features,
            [tree for subforest in subforests for tree in subforest],
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss: Spark ML regression trees fitted to Newton steps from a base margin of 0.

    Spark ML's built-in GBT gives its first tree full weight, has no early stopping patience and makes one pass per
    level of each tree. Here the learning rate applies to every tree, and the trees in a step share passes and
    gradients. Each step has about ``step_rate / learning_rate`` trees; with a ``step_rate`` of 0, gradients are
    recomputed after every tree.

    Training stops after ``patience`` trees with no improvement in held-out loss, keeping the steps up to the best loss.
    ``min_leaf_weight`` is the minimum Hessian sum in a leaf: 1 is about four rows with a predicted probability of 0.5.
    """

    kind: ClassVar[str] = "boosted"
    max_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    min_leaf_weight: int = 20
    row_share: float = 0.8
    feature_share: float = 0.5
    step_rate: float = 0.25
    patience: int = 50
    seed: int = DEFAULT_SEED

    def fit(self, data: LearningSet) -> TreeModel | FlatTreeModel:
        if data.worth_binning(self.max_depth):
            return self._fit_binned(data)
        rows, n_steps = data.rows.withColumn("_margin", F.lit(0.0)), 0

        def run_step(
            trees: int, hessian_sum: float, seed: int
        ) -> tuple[Model, float, float]:
            nonlocal rows, n_steps
            step_model = self._step(rows, trees, hessian_sum, seed)
            previous_rows, rows, n_steps = (
                rows,
                _apply_boosting_step(rows, step_model, self.learning_rate),
                n_steps + 1,
            )
            rows = (
                rows.persist() if n_steps % STEPS_PER_CHECKPOINT else materialize(rows)
            )
            loss, hessian_sum = _loss_and_curvature(rows)
            previous_rows.unpersist()
            return step_model, loss, hessian_sum

        steps = self._kept_steps(data, run_step)
        rows.unpersist()
        return TreeModel(self.kind, asdict(self), data.features, steps)

    def _fit_binned(self, data: LearningSet) -> FlatTreeModel:
        params = self.learning_rate, self.max_depth, self.row_share, self.feature_share
        with data.binned_for([self]) as binned, closing(
            Booster(binned.binned_by_seed[self.seed], *params)
        ) as booster:

            def run_step(
                trees: int, hessian_sum: float, seed: int
            ) -> tuple[list[dict], float, float]:
                return booster.step(
                    trees,
                    min(self.min_leaf_weight, _MAX_LEAF_FRACTION * hessian_sum),
                    seed,
                )

            steps = self._kept_steps(data, run_step)
        return FlatTreeModel(
            self.kind,
            asdict(self),
            data.features,
            [tree for step in steps for tree in step],
        )

    def _kept_steps(
        self, data: LearningSet, run_step: Callable[[int, float, int], tuple]
    ) -> list:
        """Boost with early stopping. ``run_step`` returns the fitted step and the resulting loss and Hessian sum."""
        trees_per_step = max(1, round(self.step_rate / self.learning_rate))
        rng = np.random.default_rng(self.seed)
        steps = []
        hessian_sum = data.n_train / 4
        total_trees = 0
        best_n_trees = 0
        best_n_steps = 0
        best_loss = math.inf
        while (
            trees := min(
                trees_per_step,
                self.max_trees - total_trees,
                best_n_trees + self.patience - total_trees,
            )
        ) > 0:
            step, loss, hessian_sum = run_step(
                trees, hessian_sum, int(rng.integers(1 << 40))
            )
            steps = [*steps, step]
            total_trees = total_trees + trees
            if not data.n_held_out or loss < best_loss:
                best_n_trees = total_trees
                best_n_steps = len(steps)
                best_loss = loss
        return steps[:best_n_steps]

    def _step(
        self, rows: DataFrame, trees: int, hessian_sum: float, seed: int
    ) -> Model:
        targets_df = rows.filter("NOT _held_out").selectExpr(
            "_vector",
            f"{_RESIDUAL_SQL} / {_HESSIAN_SQL} AS label",
            f"_weight * {_HESSIAN_SQL} AS _weight",
        )
        estimator = RandomForestRegressor(
            numTrees=trees,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=min(
                self.min_leaf_weight / hessian_sum, _MAX_LEAF_FRACTION
            ),
            bootstrap=False,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=seed,
        )
        return _fit(estimator, targets_df)


Learner = Logistic | Forest | Boosting


def _apply_boosting_step(
    rows: DataFrame, step_model: Model, learning_rate: float
) -> DataFrame:
    """Add one boosting step's output to ``_margin``. Spark ML averages the trees, so scale by the tree count."""
    margin = F.expr(
        f"_margin + {constant_sql(learning_rate * step_model.getNumTrees)} * _prediction"
    )
    return step_model.transform(rows).withColumn("_margin", margin).drop("_prediction")


def _loss_and_curvature(rows: DataFrame) -> Row:
    """Return the weighted log loss of the held-out rows and the weighted Hessian sum of the training rows."""
    loss_sql = "log1p(exp((1 - 2 * label) * _margin))"
    return rows.selectExpr(
        f"sum(if(_held_out, _weight * {loss_sql}, 0))",
        f"sum(if(_held_out, 0, _weight * {_HESSIAN_SQL}))",
    ).first()


def _fit(estimator: Estimator, rows: DataFrame) -> Model:
    for name, column in _ML_COLUMN_PARAMS.items():
        if estimator.hasParam(name):
            estimator.set(estimator.getParam(name), column)
    return estimator.fit(rows)
