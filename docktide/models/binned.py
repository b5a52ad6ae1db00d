"""Binned training data for trees: one byte per feature, in blocks that Spark caches and balances across cores."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docktide.models.inputs import ModelInputs
from docktide.models.passes import prepare_worker
from docktide.models.tree_nodes import bin_edges, to_bins
from docktide.schemas import STATION_HOUR_KEY, TARGET

# Features with nulls are quantized into levels around their mean. With a "missing" level below them, they use all bins.
LEVELS_PER_DEVIATION = 5
TOP_LEVEL = 15
MISSING_LEVEL = -16
# Bin edges are quantiles of a sample of this many rows, as in MLlib. Binning and training still use all rows.
QUANTILE_ROWS = 10_000
BLOCK_ROWS = 100_000
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 4_000_000
LABEL_BITS = 23
# Approximate limit on the number of partial histograms that any one task, or the driver, merges.
MAX_FAN_IN = 32

BinEdges = Sequence[Sequence[float]]


class Block(NamedTuple):
    """A block of rows: feature ``bins``, hashed station-hour keys, and labels as whole multiples of ``label_unit``."""

    bins: np.ndarray
    keys: np.ndarray
    labels: np.ndarray

    def draws(self, seed: int, tree: int) -> np.ndarray:
        """Return a uniform 32-bit pseudorandom value per row for one tree, independent of partitioning."""
        return make_row_hasher(seed, tree)(self.keys)


def make_row_hasher(seed: int, tree: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build one tree's hash function for row keys. Building it costs more than applying it to a small block."""
    multiplier, offset = np.random.SeedSequence([seed, tree]).generate_state(2)
    return lambda keys: keys * (multiplier | 1) + offset


def feature_values(inputs: ModelInputs) -> Column:
    """Build the feature array column for tree models.

    A rare sentinel for missing values would share a bin with neighbouring values, so features with nulls in the
    training data are quantized to few enough levels for "missing" to get its own bin. For all other features, the trees
    never saw a null in training, so nulls are imputed with the training mean.
    """

    def encode_feature(name: str) -> Column:
        if name not in inputs.scaling.incomplete:
            return inputs.scaling.filled(name)
        level = F.rint(inputs.scaling.standardized(name) * LEVELS_PER_DEVIATION)
        clipped = F.greatest(F.least(level, F.lit(TOP_LEVEL)), F.lit(-TOP_LEVEL))
        return F.when(F.col(name).isNull(), MISSING_LEVEL).otherwise(clipped)

    return F.array(*map(encode_feature, inputs.features))


def fit_bin_edges(train: DataFrame, inputs: ModelInputs) -> BinEdges:
    """Compute the bin edges for each feature."""
    sample_df = (
        train.orderBy(F.xxhash64(*STATION_HOUR_KEY))
        .limit(QUANTILE_ROWS)
        .select(feature_values(inputs))
    )
    columns = np.array([values for (values,) in sample_df.collect()]).T
    level_edges = [level + 0.5 for level in range(MISSING_LEVEL, TOP_LEVEL)]
    incomplete = inputs.scaling.incomplete
    return [
        level_edges if name in incomplete else bin_edges(column)
        for name, column in zip(inputs.features, columns)
    ]


def label_unit(inputs: ModelInputs) -> float:
    """Return the label quantization step, a small power of two.

    Its multiples sum exactly, so trees do not depend on row order or partitioning.
    """
    magnitude = abs(inputs.scaling.means[TARGET]) + inputs.scaling.deviations[TARGET]
    return math.ldexp(1, math.frexp(magnitude)[1] - LABEL_BITS)


def training_blocks(
    train: DataFrame, inputs: ModelInputs, edges: BinEdges, min_task_rows: int = 0
) -> RDD:
    """Convert the training rows to an RDD of ``Block``s.

    Training takes thousands of passes, and an RDD avoids query planning on each one. For passes that do little work per
    row, set ``min_task_rows`` so that task startup overhead does not dominate.
    """
    row_dtype = np.dtype(
        [("bins", np.uint8, (len(edges),)), ("key", np.uint32), ("label", np.float32)]
    )

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.empty(len(batch), row_dtype)
            values = batch["values"].flatten().to_numpy()
            rows["bins"], rows["key"] = (
                to_bins(values, edges).T,
                batch["key"].to_numpy(),
            )
            rows["label"] = batch["label"].to_numpy(zero_copy_only=False)
            if not (np.isfinite(values).all() and np.isfinite(rows["label"]).all()):
                raise ValueError(
                    "Trees need a finite target, and features that are finite or null"
                )
            yield pa.record_batch({"rows": [rows.tobytes()]})

    def build_block(chunks: Sequence[bytes]) -> Block:
        rows = np.frombuffer(b"".join(chunks), row_dtype)
        return Block(rows["bins"].T.copy(), rows["key"].copy(), rows["label"].copy())

    def unpack_blocks(packed_rows: Iterable[Row]) -> Iterator[Block]:
        chunks, n_bytes = [], 0
        for (chunk,) in packed_rows:
            chunks.append(chunk)
            n_bytes += len(chunk)
            if n_bytes >= BLOCK_ROWS * row_dtype.itemsize:
                yield build_block(chunks)
                chunks, n_bytes = [], 0
        if chunks:
            yield build_block(chunks)

    n_rows = inputs.scaling.n_rows
    n_cores = train.sparkSession.sparkContext.defaultParallelism
    max_partitions = math.ceil(n_rows / max(min_task_rows, MIN_TASK_ROWS))
    n_partitions = min(
        max_partitions, n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS))
    )
    encoded_df = train.select(
        feature_values(inputs).alias("values"),
        F.xxhash64(*STATION_HOUR_KEY).alias("key"),
        F.rint(F.col(TARGET) / label_unit(inputs)).alias("label"),
    )
    return (
        encoded_df.mapInArrow(pack_rows, "rows binary")
        .repartition(max(n_partitions, 2))
        .rdd.mapPartitions(unpack_blocks)
    )


def sum_over_blocks(blocks: RDD, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Apply ``measure`` to each block and sum the resulting arrays in a single pass."""
    return sum_over_tasks(blocks, lambda partition: sum(map(measure, partition)))


def sum_over_tasks(
    blocks: RDD, measure: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Apply ``measure`` to each partition and sum the resulting arrays in a single pass."""

    def aggregate_partition(partition: Iterable) -> Iterator[np.ndarray]:
        prepare_worker()
        yield measure(iter(partition))

    sums = blocks.mapPartitions(aggregate_partition)
    depth = math.ceil(math.log(blocks.getNumPartitions(), MAX_FAN_IN))
    return sums.reduce(add) if depth <= 1 else sums.treeReduce(add, depth)
