import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from docktide.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    map_batches,
    slice_batches,
)
from tests.helpers import settings

N_TEXTS, TEXT_BYTES = 100, 100_000


def collect_batch_sizes(spark):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = spark.range(N_TEXTS, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    return [
        row.n_bytes
        for row in map_batches(texts_df, measure_batch_bytes, "n_bytes long").collect()
    ]


def test_tasks_receive_all_text_in_size_limited_batches(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == N_TEXTS * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_respects_session_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "64m"}):
        assert collect_batch_sizes(spark) == [N_TEXTS * TEXT_BYTES]


def test_slice_ends_with_row_that_reaches_byte_limit():
    texts = [None, "", "a" * (SLICE_BYTES - 1), "bb", "c" * 3 * SLICE_BYTES, "d"]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], "text")
    ]
    assert slices == [texts[:4], texts[4:5], texts[5:]]
