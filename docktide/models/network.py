"""Data-parallel training of neural network regressors, which MLlib does not provide.

Training rows are partitioned into shards of bounded size. In each epoch, every shard starts from the shared weights and
runs Adam over its own rows, using the configured batch size regardless of the shard count. The results are averaged,
weighted by row count (federated averaging; McMahan et al., 2017). Each epoch is one Spark job however many networks
are trained at once, and the executors return weights rather than training rows.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.models import perceptron
from docktide.models.inputs import SEED, ModelInputs, shuffle_into_shards, shard_count
from docktide.models.passes import (
    CACHE_STORAGE_LEVEL,
    PickleCachedFunction,
    prepare_worker,
)
from docktide.schemas import STATION_HOUR_KEY, TARGET
from docktide.storage import read_json, write_json

WEIGHTS_FILE = "network.json"
HELD_BACK_SHARE = 0.05
# Minimum decrease in validation MSE, on the standardized target, that counts as an improvement.
MIN_GAIN = 1e-4
# Add another shard only above this many rows per shard, so that each runs many optimizer steps per epoch.
SHARD_ROWS = 65_536
# Maximum number of shard results aggregated by a single task or collect.
MAX_FAN_IN = 16

# The training config, optimizer state and epoch number that every shard starts from.
EpochStart = tuple[perceptron.TrainingConfig, np.ndarray, int]
# The summed ``_EpochStats`` of a group of shards, and the sum of their updated states weighted by row count.
Sums = tuple[list[float], np.ndarray]
# Partial sums keyed by (network index, index of the shard or shard group).
Result = tuple[tuple[int, int], Sums]


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with ReLU activations, trained with Adam on standardized features and target.

    Training stops after ``max_epochs``, or after ``patience`` epochs without improvement on a 5% validation split of
    the training rows. The weights with the lowest validation error are kept.
    """

    family: ClassVar[str] = "mlp"

    hidden_layers: Sequence[int] = (128, 64)
    l2_penalty: float = 1e-4
    learning_rate: float = 1e-3
    batch_size: int = 4096
    max_epochs: int = 80
    patience: int = 8
    seed: int = SEED

    def layer_sizes(self, inputs: ModelInputs) -> tuple[int, ...]:
        return (len(inputs.features), *self.hidden_layers, 1)

    def fit(
        self, train: DataFrame, inputs: ModelInputs, folder: str
    ) -> "FittedNetwork":
        (fitted,) = fit_networks(train, inputs, [self])
        saved = {"epochs": fitted.epochs, "parameters": fitted.parameters.tolist()}
        write_json(train.sparkSession, f"{folder}/{WEIGHTS_FILE}", saved)
        return fitted

    def load(
        self, spark: SparkSession, inputs: ModelInputs, folder: str
    ) -> "FittedNetwork":
        saved = read_json(spark, f"{folder}/{WEIGHTS_FILE}")
        return FittedNetwork(
            spark,
            inputs,
            self.layer_sizes(inputs),
            np.array(saved["parameters"]),
            saved["epochs"],
        )


@dataclass(frozen=True)
class FittedNetwork:
    """A trained network's parameters and its per-epoch history of ``(epoch, train_loss, held_back_mse)``."""

    spark: SparkSession
    inputs: ModelInputs
    sizes: tuple[int, ...]
    parameters: np.ndarray
    epochs: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        parameters = self.parameters.astype(float)
        sizes = self.sizes
        scaling = self.inputs.scaling

        @F.arrow_udf("double")
        def forward_pass(features: pa.Array) -> pa.Array:
            return pa.array(
                perceptron.predict(
                    parameters,
                    sizes,
                    features.flatten().to_numpy().reshape(-1, sizes[0]),
                )
            )

        z_score = forward_pass(
            F.array(*map(scaling.standardized, self.inputs.features))
        )
        return rows.withColumn("y_pred", scaling.restored(TARGET, z_score))

    def loss_curve(self) -> DataFrame:
        curve = pa.table(
            list(zip(*self.epochs)), names=["epoch", "train_loss", "held_back_mse"]
        )
        return self.spark.createDataFrame(curve).orderBy("epoch")

    def diagnostics(self) -> dict[str, DataFrame]:
        return {"loss_curve": self.loss_curve()}

    def summary(self) -> dict[str, Any]:
        return {
            "epochs": len(self.epochs),
            "train_loss": [loss for _, loss, _ in self.epochs],
        }


class _EpochStats(NamedTuple):
    """Per-epoch statistics that shards report with their weights. All fields are additive across shards."""

    rows: float
    loss_sum: float
    held_back_rows: float
    held_back_error_sum: float


class _TrainingState:
    """Training progress of one network. Each epoch's averaged weights are validated in the next epoch's job."""

    def __init__(self, network: Network, inputs: ModelInputs):
        self.network = network
        self.descent = perceptron.TrainingConfig(
            sizes=network.layer_sizes(inputs),
            learning_rate=network.learning_rate,
            penalty=network.l2_penalty,
            batch_rows=network.batch_size,
            seed=network.seed,
            max_epochs=network.max_epochs,
        )
        self.best_parameters = perceptron.initial_parameters(
            self.descent.sizes, network.seed
        )
        self.best_error, self.stalled_epochs = math.inf, 0
        moments = np.zeros_like(self.best_parameters)
        self.state = np.stack([self.best_parameters, moments, moments])
        self.train_losses: list[float] = []
        self.held_back_errors: list[float] = []

    @property
    def finished(self) -> bool:
        return (
            len(self.held_back_errors) >= self.network.max_epochs
            or self.stalled_epochs >= self.network.patience
        )

    def next_epoch(self) -> EpochStart:
        return self.descent, self.state, len(self.train_losses)

    def advance(self, stats: _EpochStats, state_sum: np.ndarray) -> None:
        if not stats.rows:
            raise ValueError("Too few training rows for a network")
        if self.train_losses:
            n_validation = stats.held_back_rows
            self._record_error(
                stats.held_back_error_sum / n_validation
                if n_validation
                else 2 * self.train_losses[-1]
            )
        self.train_losses.append(stats.loss_sum / stats.rows)
        self.state = (state_sum / stats.rows).reshape(self.state.shape)

    def result(self, spark: SparkSession, inputs: ModelInputs) -> FittedNetwork:
        epochs = list(zip(itertools.count(1), self.train_losses, self.held_back_errors))
        return FittedNetwork(
            spark, inputs, self.descent.sizes, self.best_parameters, epochs
        )

    def _record_error(self, error: float) -> None:
        self.held_back_errors.append(error)
        self.stalled_epochs = (
            0 if error < self.best_error - MIN_GAIN else self.stalled_epochs + 1
        )
        if error < self.best_error:
            self.best_error, self.best_parameters = error, self.state[0]


def fit_networks(
    train: DataFrame, inputs: ModelInputs, networks: Sequence[Network]
) -> list[FittedNetwork]:
    """Train several networks on the same cached rows, with one job per epoch."""
    n_shards = shard_count(inputs.scaling.n_rows, min_rows=SHARD_ROWS)
    runs = [_TrainingState(network, inputs) for network in networks]
    blocks = _packed_blocks(train, inputs, n_shards).persist(CACHE_STORAGE_LEVEL)
    try:
        while starts := {
            index: run.next_epoch()
            for index, run in enumerate(runs)
            if not run.finished
        }:
            groups = _task_groups(starts, n_shards, blocks.context.defaultParallelism)
            epoch_rdds = [
                blocks.mapPartitionsWithIndex(partial(_run_epoch, group))
                for group in groups
            ]
            results = _tree_reduce(
                (
                    blocks.context.union(epoch_rdds)
                    if len(epoch_rdds) > 1
                    else epoch_rdds[0]
                ),
                n_shards,
            )
            for index, (stats, state_sum) in _sum_results(results.collect()):
                runs[index].advance(_EpochStats(*stats), state_sum)
            results.cleanShuffleDependencies()
    finally:
        blocks.unpersist()
    return [run.result(train.sparkSession, inputs) for run in runs]


def _task_groups(
    starts: dict[int, EpochStart], n_shards: int, n_cores: int
) -> list[dict[int, EpochStart]]:
    """Assign networks round-robin, largest first, to the fewest groups whose per-shard tasks keep all cores busy."""
    n_groups = min(len(starts), n_cores // math.gcd(n_cores, n_shards))
    largest_first = sorted(starts, key=lambda index: -starts[index][1].size)
    return [
        {index: starts[index] for index in largest_first[offset::n_groups]}
        for offset in range(n_groups)
    ]


def _packed_blocks(train: DataFrame, inputs: ModelInputs, n_shards: int) -> RDD:
    """Pack ``(features..., target, is_validation)`` as float32 bytes to avoid per-epoch planning and conversion."""
    is_validation = (
        F.pmod(F.xxhash64(F.lit(SEED), *STATION_HOUR_KEY), F.lit(1000))
        < HELD_BACK_SHARE * 1000
    )
    row = F.array(
        *map(inputs.scaling.standardized, (*inputs.features, TARGET)),
        is_validation.cast("double"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [batch["row"].flatten().to_numpy().tobytes()]}
            )

    packed = (
        shuffle_into_shards(train, n_shards)
        .select(row.cast("array<float>").alias("row"))
        .mapInArrow(pack, "block binary")
    )
    return packed.rdd.map(itemgetter(0))


@PickleCachedFunction
def _run_epoch(
    starts: dict[int, EpochStart], shard: int, blocks: Iterable[bytes]
) -> Iterator[Result]:
    """Run one epoch of each network on one shard. A network that has completed its last epoch is only validated."""
    prepare_worker()
    (n_features,) = {config.sizes[0] for config, _, _ in starts.values()}
    rows = np.frombuffer(b"".join(blocks), np.float32).reshape(-1, n_features + 2)
    is_validation = rows[:, -1] > 0
    validation_rows = rows[is_validation]
    train_indices = np.flatnonzero(~is_validation)
    for index, (config, state, epoch) in starts.items():
        errors = (
            perceptron.predict(state[0], config.sizes, validation_rows[:, :-2])
            - validation_rows[:, -2]
        )
        loss_sum = 0.0
        if epoch < config.max_epochs:
            state, loss_sum = perceptron.train_epoch(
                config, state, epoch, rows, train_indices
            )
        yield (index, shard), (
            [len(train_indices), loss_sum, len(errors), float(errors @ errors)],
            state * len(train_indices),
        )


def _tree_reduce(results: RDD, n_shards: int) -> RDD:
    """Tree-aggregate shard results in successive shuffles until each network has at most ``MAX_FAN_IN`` of them."""

    def sum_partition(
        partition_id: int, partition: Iterable[Result]
    ) -> Iterator[Result]:
        return (
            ((index, partition_id), sums) for index, sums in _sum_results(partition)
        )

    while n_shards > MAX_FAN_IN:
        n_shards = math.ceil(n_shards / MAX_FAN_IN)
        results = results.partitionBy(n_shards, itemgetter(1)).mapPartitionsWithIndex(
            sum_partition
        )
    return results


def _sum_results(results: Iterable[Result]) -> Iterator[tuple[int, Sums]]:
    """Sum the results for each network in a deterministic order, so that reruns produce identical weights."""
    for index, group in itertools.groupby(
        sorted(results, key=itemgetter(0)), lambda result: result[0][0]
    ):
        stats, states = zip(*map(itemgetter(1), group))
        yield index, (np.sum(stats, axis=0).tolist(), sum(states))
