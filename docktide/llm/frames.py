"""Shared DataFrame helpers for the corpus operators: batched text functions, content hashes and salted joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.storage import materialize_lookup_table

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES
NUM_SALTS = 256


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def content_hash(value: Column | str) -> Column:
    """Return a 16-byte hash to shuffle in place of the full text. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(value, F.lit("")), 256), 1, 32))


def slice_batches(
    batches: Iterator[pa.RecordBatch], input_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``input_col`` to bound task memory."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[input_col].type)
            else pc.binary_length
        )
        sizes = length_func(batch[input_col]).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, setting the session's Arrow batch size to ``BATCH_BYTES`` if it is unset.

    Spark's default allows batches of up to 64 MB, and every task holds several copies outside the JVM heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to slices of ``input_col`` and return ``keep_cols`` followed by the new columns in ``schema``.

    A new column replaces a kept column with the same name.
    """
    new_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep_cols if name.lower() not in new_schema.names]
    required_cols = list(dict.fromkeys([*keep_cols, input_col]))
    # Use positional aliases inside the task, since mapInArrow does not support every column name.
    aliases = [str(position) for position in range(len(required_cols))]
    input_alias = aliases[required_cols.index(input_col)]
    output_names = [*aliases[: len(keep_cols)], *new_schema.names]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_alias):
            yield pa.record_batch(
                [*batch.columns[: len(keep_cols)], *func(batch[input_alias])],
                output_names,
            )

    aliased = df.select(*map(column, required_cols)).toDF(*aliases)
    return map_batches(
        aliased,
        transform_batches,
        StructType([*aliased.schema[: len(keep_cols)], *new_schema]),
    ).toDF(*keep_cols, *new_schema.names)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``. Rows with null keys are dropped.

    Unlike a window function, this never moves a whole group into one partition: it uses partial aggregation, then joins
    the result back on each salt present in the group. ``spread_by`` is the column to salt on and should vary within a
    group.
    """
    salted = df.withColumn("_salt", _salt(spread_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(key).agg(*agg_exprs, F.collect_set("_salt").alias("_salt"))
    filtered_groups = groups if having is None else groups.filter(having)
    return salted.join(
        filtered_groups.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table that has one row per key, salting the join key to reduce skew from hot keys."""
    salted = df.withColumn("_salt", _salt(spread_by))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def match_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents on ``(doc_id, text_key)``. Text is shuffled only if ``doc_keys`` is large."""
    key_col = unique_column_name(docs, "listed")
    lookup = materialize_lookup_table(
        doc_keys.select(F.struct("doc_id", "text_key").alias(key_col))
    )
    return docs.join(
        lookup,
        F.struct("doc_id", content_hash("text").alias("text_key")) == F.col(key_col),
        how,
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("short")
