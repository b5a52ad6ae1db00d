"""Gradient-boosted trees and random forests: hyperparameters, training, persistence and scoring."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import starmap
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docktide.models.bagging import fit_bagged_trees
from docktide.models.binned import (
    BinEdges,
    feature_values,
    fit_bin_edges,
    label_unit,
    training_blocks,
)
from docktide.models.boosting import (
    BoosterParams,
    fit_boosted_trees,
    fit_boosted_models,
)
from docktide.models.ensemble import Ensemble
from docktide.models.inputs import SEED, ModelInputs, shuffle_into_shards, shard_count
from docktide.models.passes import CACHE_STORAGE_LEVEL
from docktide.models.tree_nodes import (
    LEAF_CUT,
    MAX_BINS,
    SCORING_TYPES,
    TreeParams,
    Tree,
    TreeTraverser,
    to_bins,
)
from docktide.operators.keys import labels_table
from docktide.schemas import STATION_HOUR_KEY, TARGET
from docktide.session import run_concurrently, estimate_num_tasks
from docktide.storage import (
    materialize,
    read_json,
    get_checkpoint_dir,
    write_json,
    write_table,
)

logger = logging.getLogger(__name__)

# MLlib fits every boosted tree but the first to the gradient of the squared error, which is twice the residual.
GRADIENT_SCALE = 2
TREES_PER_CHECKPOINT = 5
# Up to this row count, job scheduling overhead dominates boosting time, so binning would not help.
MAX_MLLIB_ROWS = 500_000
# MLlib scans every row at every level of every tree. This limit equals 100 trees of depth 6 on MAX_MLLIB_ROWS rows.
MAX_MLLIB_ROW_VISITS = 300_000_000
# Below this row count, launching a task takes longer than a single model's pass over the data.
BOOSTED_ROWS_PER_TASK = 200_000
SCORED_ROWS_PER_TASK = 1_000_000
EDGES_FILE = "bin_edges.json"
# One row per tree: split count and squared error reduction per feature, plus the serialized scoring arrays.
TREE_SCHEMA = (
    "tree int, nodes long, splits array<long>, decrease array<double>, "
    + ", ".join(f"`{name}` binary" for name in SCORING_TYPES)
)


@dataclass(frozen=True)
class SavedTrees(ABC):
    """Base class for ensembles whose trees are saved in subfolders of ``folder``."""

    spark: SparkSession
    inputs: ModelInputs
    folder: str

    def feature_importance(self) -> DataFrame:
        """Return each feature's split count, mean squared-error ``gain``, rank and share of total impurity decrease."""
        features_df = labels_table(self.spark, self.inputs.features).toDF(
            "index", "feature"
        )
        totals_df = (
            features_df.join(self._used_features(), "index", "left")
            .drop("index")
            .fillna(0)
        )
        # Unpartitioned windows are safe here because there is only one row per feature.
        decrease = F.col("splits") * F.col("gain")
        return totals_df.withColumns(
            {
                "rank": F.row_number().over(Window.orderBy(F.desc("gain"), "feature")),
                "impurity_share": F.try_divide(
                    decrease, F.sum(decrease).over(Window.partitionBy())
                ),
            }
        )

    def diagnostics(self) -> dict[str, DataFrame]:
        return {"feature_importance": self.feature_importance()}

    def summary(self) -> dict[str, Any]:
        return (
            self._stored()
            .agg(F.count("*").alias("trees"), F.sum("nodes").alias("nodes"))
            .first()
            .asDict()
        )

    def _used_features(self) -> DataFrame:
        stats_df = self._stored().select(
            F.posexplode(F.arrays_zip("splits", "decrease")).alias("index", "own")
        )
        splits = F.sum("own.splits")
        gain = F.try_divide(F.sum("own.decrease"), splits)
        return stats_df.groupBy("index").agg(splits.alias("splits"), gain.alias("gain"))

    @abstractmethod
    def _stored(self) -> DataFrame:
        """Read the saved trees into a single DataFrame."""


@dataclass(frozen=True)
class BoostedTrees(SavedTrees):
    """An additive ensemble whose trees are small enough to keep in memory as ``members``."""

    edges: BinEdges
    members: Sequence[Tree]

    @property
    def trees(self) -> int:
        return len(self.members)

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "y_pred",
            _sum_of_trees(Ensemble(self.members).predictions, self.inputs, self.edges),
        )

    def learning_curve(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass over ``rows``."""
        ensemble = Ensemble(self.members)
        n_trees = self.trees
        edges = self.edges

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums, n_rows = np.zeros(n_trees), 0
            for batch in batches:
                bins = to_bins(batch["values"].flatten().to_numpy(), edges)
                residuals = batch["label"].to_numpy()
                n_rows += len(batch)
                for tree_id, prediction in enumerate(ensemble.predictions(bins)):
                    residuals = residuals - prediction
                    sums[tree_id] += np.square(residuals).sum()
            yield pa.record_batch(
                {
                    "tree": np.arange(len(sums)),
                    "error": sums,
                    "n_rows": np.full(len(sums), n_rows),
                }
            )

        eval_df = rows.select(
            feature_values(self.inputs).alias("values"),
            F.col(TARGET).cast("double").alias("label"),
        )
        by_tree = eval_df.mapInArrow(
            sum_squared_errors, "tree long, error double, n_rows long"
        ).groupBy("tree")
        return [
            math.sqrt(mse)
            for _, mse in sorted(
                by_tree.agg(F.sum("error") / F.sum("n_rows")).collect()
            )
        ]

    def summary(self) -> dict[str, Any]:
        return SavedTrees.summary(self) | {
            "starting_estimate": "the first tree, at full weight"
        }

    def _stored(self) -> DataFrame:
        return _read_trees(self.spark, self.folder, range(1))


@dataclass(frozen=True)
class MllibTrees(SavedTrees):
    """A constant ``base`` plus a weighted sum of MLlib ensembles, which are kept in memory as ``parts``."""

    weights: Sequence[float]
    parts: Sequence[GBTRegressionModel]
    base: float | None = None

    @property
    def trees(self) -> int:
        return sum(submodel.getNumTrees for submodel in self.parts)

    def predict(self, rows: DataFrame) -> DataFrame:
        base_df = rows.withColumns(
            {
                "features": _feature_vector(self.inputs),
                "y_pred": F.lit(self.base or 0.0),
            }
        )
        return _add_predictions(base_df, "y_pred", self.parts, self.weights).drop(
            "features"
        )

    def learning_curve(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass. Requires exactly one submodel."""
        (model,) = self.parts
        eval_df = rows.select(
            _feature_vector(self.inputs).alias("features"), F.col(TARGET).alias("label")
        )
        return [
            math.sqrt(mse) for mse in model.evaluateEachIteration(eval_df, "squared")
        ]

    def summary(self) -> dict[str, Any]:
        initial_estimate = (
            "the first tree, at full weight"
            if self.base is None
            else "the mean training target"
        )
        count_exprs = F.count_if(F.col("nodeData.id") == 0).alias("trees"), F.count(
            "*"
        ).alias("nodes")
        return self._stored().agg(*count_exprs).first().asDict() | {
            "starting_estimate": initial_estimate
        }

    def _used_features(self) -> DataFrame:
        scale = F.when(F.col("treeID") > 0, GRADIENT_SCALE**2).otherwise(1)
        gain = F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0] / scale
        splits_df = self._stored().filter(F.col("nodeData.leftChild") >= 0)
        return splits_df.groupBy(
            F.col("nodeData.split.featureIndex").alias("index")
        ).agg(F.count("*").alias("splits"), F.avg(gain).alias("gain"))

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(
            *(
                f"{_submodel_path(self.folder, i)}/data"
                for i in range(len(self.weights))
            )
        )


@dataclass(frozen=True)
class SavedForest(SavedTrees):
    """A forest stored as batches of trees (``groves``). Each scoring pass loads ``groves_in_flight`` batches."""

    edges: BinEdges
    trees: int
    groves: int
    groves_in_flight: int

    def predict(self, rows: DataFrame) -> DataFrame:
        n_tasks = estimate_num_tasks(self.spark, rows.count(), SCORED_ROWS_PER_TASK)
        scored_df = rows.withColumn("y_pred", F.lit(0.0)).repartition(n_tasks)
        for start in range(0, self.groves, self.groves_in_flight):
            batch_ids = range(self.groves)[start : start + self.groves_in_flight]
            scored_df = self._add_groves(scored_df, batch_ids)
        return scored_df

    def _add_groves(self, scored_df: DataFrame, groves: range) -> DataFrame:
        def predict_per_tree(bins: np.ndarray) -> Iterator[np.ndarray]:
            return starmap(TreeTraverser(bins).predict, broadcast_trees.value)

        # Broadcast plain tuples so that executors can deserialize the trees without this package installed.
        broadcast_trees = self.spark.sparkContext.broadcast(
            [
                (tree.routes(), tree.level.max(), tree.value)
                for tree in _load_trees(self.spark, self.folder, groves)
            ]
        )
        try:
            contribution = (
                _sum_of_trees(predict_per_tree, self.inputs, self.edges) / self.trees
            )
            return materialize(
                scored_df.withColumn("y_pred", F.col("y_pred") + contribution)
            )
        finally:
            broadcast_trees.destroy()

    def _stored(self) -> DataFrame:
        return _read_trees(self.spark, self.folder, range(self.groves))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted regression trees with squared error loss, initialized with the first tree at full weight."""

    family: ClassVar[str] = "boosted_trees"

    trees: int = 100
    learning_rate: float = 0.05
    max_depth: int = 6
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        rates = self.learning_rate, self.row_sampling, self.feature_sampling
        if (
            min(self.trees, self.max_depth, self.min_leaf_rows) < 1
            or min(rates) <= 0
            or max(rates[1:]) > 1
        ):
            raise ValueError(f"A setting is out of range in {self}")

    def fit(
        self, train: DataFrame, inputs: ModelInputs, folder: str
    ) -> BoostedTrees | MllibTrees:
        """Fit small workloads with MLlib and large ones on binned rows (same algorithm, different random samples)."""
        spark = train.sparkSession
        if self._is_small_fit(inputs):
            model = self._booster(self.trees, self.seed).fit(
                _training_points(train, inputs, F.col(TARGET))
            )
            model.write().overwrite().save(_submodel_path(folder, 0))
            write_json(spark, f"{folder}/{EDGES_FILE}", None)
            return MllibTrees(spark, inputs, folder, [1.0], [model])
        edges = fit_bin_edges(train, inputs)
        blocks = training_blocks(train, inputs, edges, BOOSTED_ROWS_PER_TASK)
        members = fit_boosted_trees(
            blocks,
            self._growth(len(edges)),
            self.trees,
            self.learning_rate,
            self.row_sampling,
        )
        return self._save(spark, inputs, edges, members, folder)

    @staticmethod
    def fit_together(
        learners: Sequence["Boosting"],
        train: DataFrame,
        inputs: ModelInputs,
        folders: Sequence[str],
    ) -> list[BoostedTrees | MllibTrees]:
        """Fit each learner as ``fit`` would. Large fits with equal tree counts share binning and data passes."""
        spark = train.sparkSession
        n_trees = max((gbt.trees for gbt in learners), default=0)
        can_share_passes = {(type(gbt), gbt.trees) for gbt in learners} == {
            (Boosting, n_trees)
        }
        if not can_share_passes or any(gbt._is_small_fit(inputs) for gbt in learners):
            return run_concurrently(
                spark,
                [
                    partial(gbt.fit, train, inputs, path)
                    for gbt, path in zip(learners, folders)
                ],
            )
        edges = fit_bin_edges(train, inputs)
        blocks = training_blocks(
            train, inputs, edges, BOOSTED_ROWS_PER_TASK // len(learners)
        )
        params = [
            BoosterParams(gbt._growth(len(edges)), gbt.learning_rate, gbt.row_sampling)
            for gbt in learners
        ]
        fitted = zip(learners, fit_boosted_models(blocks, params, n_trees), folders)
        return run_concurrently(
            spark,
            [partial(gbt._save, spark, inputs, edges, *args) for gbt, *args in fitted],
        )

    def load(
        self, spark: SparkSession, inputs: ModelInputs, folder: str
    ) -> BoostedTrees | MllibTrees:
        edges = read_json(spark, f"{folder}/{EDGES_FILE}")
        if edges is None:
            return MllibTrees(
                spark,
                inputs,
                folder,
                [1.0],
                _load_submodels(spark, GBTRegressionModel, folder, range(1)),
            )
        return BoostedTrees(
            spark, inputs, folder, edges, _load_trees(spark, folder, range(1))
        )

    def _is_small_fit(self, inputs: ModelInputs) -> bool:
        return inputs.scaling.n_rows <= min(
            MAX_MLLIB_ROWS, MAX_MLLIB_ROW_VISITS / (self.trees * self.max_depth)
        )

    def _growth(self, n_features: int) -> TreeParams:
        features_per_split = math.ceil(self.feature_sampling * n_features)
        return TreeParams(
            n_features,
            features_per_split,
            self.max_depth,
            self.min_leaf_rows,
            self.seed,
        )

    def _save(
        self,
        spark: SparkSession,
        inputs: ModelInputs,
        edges: BinEdges,
        members: Sequence[Tree],
        folder: str,
    ) -> BoostedTrees:
        records = [
            _tree_record(len(edges), label_unit(inputs), indexed_tree)
            for indexed_tree in enumerate(members)
        ]
        write_table(
            spark.createDataFrame(records, TREE_SCHEMA).coalesce(1),
            _trees_path(folder, 0),
        )
        write_json(spark, f"{folder}/{EDGES_FILE}", edges)
        return self.load(spark, inputs, folder)

    def _booster(self, trees: int, seed: int) -> GBTRegressor:
        return GBTRegressor(
            lossType="squared",
            maxIter=trees,
            stepSize=self.learning_rate / GRADIENT_SCALE,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_sampling,
            featureSubsetStrategy=str(float(self.feature_sampling)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=MAX_BINS,
            seed=seed,
        )


@dataclass(frozen=True)
class StagedBoosting(Boosting):
    """Boosting that checkpoints every ``stage_trees`` trees so that an interrupted run can resume.

    MLlib does not support warm starts, so trees are fitted to the residuals one at a time. Each is scaled by the
    learning rate and added to the mean training target.
    """

    stage_trees: int = 25

    def fit(self, train: DataFrame, inputs: ModelInputs, folder: str) -> MllibTrees:
        spark = train.sparkSession
        fingerprint = self._identity(train, inputs)
        checkpoints = _read_stage_metadata(spark, folder)
        if any(
            checkpoint["run"] != fingerprint or checkpoint["trees"] > self.trees
            for checkpoint in checkpoints
        ):
            raise ValueError(
                f"The checkpoint in {folder} was made with other settings or training rows"
            )
        model = self.load(spark, inputs, folder)
        stage = len(checkpoints)
        while tree_ids := range(
            len(model.parts), min(len(model.parts) + self.stage_trees, self.trees)
        ):
            self._grow(
                _training_points(
                    model.predict(train), inputs, F.col(TARGET) - F.col("y_pred")
                ),
                tree_ids,
                folder,
            )
            write_json(
                spark,
                f"{folder}/stage-{stage}.json",
                {"trees": tree_ids.stop, "run": fingerprint},
            )
            logger.info(
                "Checkpoint at %d of %d trees in %s", tree_ids.stop, self.trees, folder
            )
            # Reload the saved trees so that uninterrupted and resumed runs behave identically.
            submodels = [
                *model.parts,
                *_load_submodels(spark, GBTRegressionModel, folder, tree_ids),
            ]
            model = replace(
                model, parts=submodels, weights=[self.learning_rate] * len(submodels)
            )
            stage = stage + 1
        return model

    def load(self, spark: SparkSession, inputs: ModelInputs, folder: str) -> MllibTrees:
        """Load the trees from all completed stages, if any."""
        n_trees = max(
            (checkpoint["trees"] for checkpoint in _read_stage_metadata(spark, folder)),
            default=0,
        )
        parts = _load_submodels(spark, GBTRegressionModel, folder, range(n_trees))
        return MllibTrees(
            spark,
            inputs,
            folder,
            [self.learning_rate] * n_trees,
            parts,
            inputs.scaling.means[TARGET],
        )

    def _grow(self, residuals_df: DataFrame, numbers: range, folder: str) -> None:
        """Fit and save one tree per ID in ``numbers``. Residuals are cached because each fit reads them three times."""
        pending_saves, cached_dfs = [], []
        try:
            for tree_id in numbers:
                if pending_saves and len(pending_saves) % TREES_PER_CHECKPOINT == 0:
                    residuals_df = residuals_df.checkpoint()
                cached_dfs.append(residuals_df.persist())
                tree = self._booster(1, self.seed + tree_id).fit(residuals_df)
                if len(cached_dfs) > 1:
                    cached_dfs.pop(0).unpersist()
                residuals_df = _add_predictions(
                    residuals_df, "label", [tree], [-self.learning_rate]
                )
                pending_saves.append(
                    partial(
                        tree.write().overwrite().save, _submodel_path(folder, tree_id)
                    )
                )
        finally:
            for df in cached_dfs:
                df.unpersist()
        run_concurrently(residuals_df.sparkSession, pending_saves)

    def _identity(self, train: DataFrame, inputs: ModelInputs) -> dict[str, Any]:
        """Return the fingerprint that must match to resume. It ignores row order and the tree count, which may grow."""
        settings = {
            name: value for name, value in asdict(self).items() if name != "trees"
        }
        checksum = train.agg(
            F.sum(
                F.xxhash64(*STATION_HOUR_KEY, TARGET, *inputs.features).cast(
                    "decimal(38)"
                )
            )
        ).first()[0]
        return settings | {
            "features": list(inputs.features),
            "rows_checksum": str(checksum),
        }


@dataclass(frozen=True)
class Forest:
    """A random forest with bootstrap sampling and sqrt(n_features) candidate features per split.

    Each tree's sample is shuffled once, so trees are trained in ``groves`` batches, each on the full dataset, with
    ``groves_in_flight`` batches trained or loaded at a time. More batches use less disk and memory for the same trees.
    """

    family: ClassVar[str] = "random_forest"

    trees: int = 300
    max_depth: int = 18
    min_leaf_rows: int = 1
    groves: int = 20
    groves_in_flight: int = 4
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.trees,
                self.max_depth,
                self.min_leaf_rows,
                self.groves,
                self.groves_in_flight,
            )
            < 1
        ):
            raise ValueError(f"A setting is out of range in {self}")

    def fit(self, train: DataFrame, inputs: ModelInputs, folder: str) -> SavedForest:
        spark = train.sparkSession
        edges = fit_bin_edges(train, inputs)
        params = TreeParams(
            len(edges),
            math.ceil(math.sqrt(len(edges))),
            self.max_depth,
            self.min_leaf_rows,
            self.seed,
        )
        blocks = training_blocks(train, inputs, edges).persist(CACHE_STORAGE_LEVEL)

        def fit_batch(batch_id: int, numbers: np.ndarray) -> None:
            trees_rdd = fit_bagged_trees(
                blocks, inputs.scaling.n_rows, params, numbers.tolist()
            )
            records_rdd = trees_rdd.map(
                partial(_tree_record, len(edges), label_unit(inputs))
            )
            write_table(
                spark.createDataFrame(records_rdd, TREE_SCHEMA),
                _trees_path(folder, batch_id),
            )
            records_rdd.cleanShuffleDependencies()

        try:
            blocks.count()
            batches = enumerate(
                np.array_split(np.arange(self.trees), min(self.groves, self.trees))
            )
            run_concurrently(
                spark,
                [partial(fit_batch, *batch) for batch in batches],
                self.groves_in_flight,
            )
        finally:
            blocks.unpersist()
        write_json(spark, f"{folder}/{EDGES_FILE}", edges)
        return self.load(spark, inputs, folder)

    def load(
        self, spark: SparkSession, inputs: ModelInputs, folder: str
    ) -> SavedForest:
        edges = read_json(spark, f"{folder}/{EDGES_FILE}")
        n_batches = min(self.groves, self.trees)
        return SavedForest(
            spark, inputs, folder, edges, self.trees, n_batches, self.groves_in_flight
        )


def _tree_record(width: int, unit: float, numbered: tuple[int, Tree]) -> tuple:
    """Serialize a tree to a ``TREE_SCHEMA`` row, rescaling from label units to bike counts."""
    tree_id, tree = numbered
    splits = np.bincount(tree.feature[tree.cut != LEAF_CUT], minlength=width)
    decrease = np.bincount(tree.feature, tree.gain, width) * unit**2
    arrays = tree._replace(value=tree.value * unit)[: len(SCORING_TYPES)]
    return (
        tree_id,
        tree.size,
        splits.tolist(),
        decrease.tolist(),
        *(array.tobytes() for array in arrays),
    )


def _trees_path(folder: str, index: int) -> str:
    return f"{folder}/trees-{index}"


def _read_trees(spark: SparkSession, folder: str, tables: Sequence[int]) -> DataFrame:
    return spark.read.schema(TREE_SCHEMA).parquet(
        *(_trees_path(folder, index) for index in tables)
    )


def _load_trees(spark: SparkSession, folder: str, tables: Sequence[int]) -> list[Tree]:
    records = (
        row
        for index in tables
        for row in sorted(_read_trees(spark, folder, [index]).collect())
    )
    return [
        Tree(
            *(np.frombuffer(row[name], dtype) for name, dtype in SCORING_TYPES.items())
        )
        for row in records
    ]


def _sum_of_trees(
    predictions: Callable[[np.ndarray], Iterable[np.ndarray]],
    inputs: ModelInputs,
    edges: BinEdges,
) -> Column:
    @F.arrow_udf("double")
    def sum_of_trees(values: pa.Array) -> pa.Array:
        return pa.array(sum(predictions(to_bins(values.flatten().to_numpy(), edges))))

    return sum_of_trees(feature_values(inputs))


def _feature_vector(inputs: ModelInputs) -> Column:
    return array_to_vector(feature_values(inputs))


def _training_points(rows: DataFrame, inputs: ModelInputs, label: Column) -> DataFrame:
    """Checkpoint feature vectors and labels, since MLlib reads them several times and again after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    sharded_df = shuffle_into_shards(
        rows, shard_count(inputs.scaling.n_rows, min_rows=8_000, enough=4)
    )
    return sharded_df.select(
        _feature_vector(inputs).alias("features"), label.alias("label")
    ).checkpoint()


def _add_predictions(
    df: DataFrame, column: str, parts: Sequence, weights: Sequence[float]
) -> DataFrame:
    """Add the weighted predictions of MLlib models to a column."""
    scored_df, total = df, F.col(column)
    for i, (submodel, weight) in enumerate(zip(parts, weights)):
        scored_df = submodel.setPredictionCol(f"part_{i}").transform(scored_df)
        total += weight * F.col(f"part_{i}")
    return scored_df.withColumn(column, total).select(*df.columns)


def _read_stage_metadata(spark: SparkSession, folder: str) -> list[dict[str, Any]]:
    checkpoints = []
    while checkpoint := read_json(spark, f"{folder}/stage-{len(checkpoints)}.json"):
        checkpoints.append(checkpoint)
    return checkpoints


def _submodel_path(folder: str, index: int) -> str:
    return f"{folder}/part-{index}"


def _load_submodels(
    spark: SparkSession, kind: type, folder: str, numbers: range
) -> list:
    return run_concurrently(
        spark, [partial(kind.load, _submodel_path(folder, index)) for index in numbers]
    )
