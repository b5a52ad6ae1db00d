"""Count tokens without storing token ids: count BPE pieces once per distinct pre-token, then join to the documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    value_counts_per_row,
    list_array,
    reduce_rows,
    offsets_to_row_indices,
)
from docktide.llm.frames import map_batches, map_column
from docktide.llm.pre_tokens import pre_tokenize
from docktide.llm.vocabularies import ByteLevelTokenizer
from docktide.storage import materialize

MAX_COMMON_BYTES, LEVELS_PER_DOUBLING = 128, 8
PARTIAL_COUNTS_SCHEMA = "n_bytes long, common_tokens long, rare array<struct<pre_token: binary, frequency: long>>"


def pre_token_stats(docs: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus as bytes, with its ``frequency`` and ``n_pieces``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for window in pre_tokenize(batches, tokenizer.split):
            frequencies = sum(
                np.bincount(codes, minlength=len(window.distinct))
                for _, codes, _ in window.texts
            )
            yield pa.record_batch(
                {"pre_token": window.distinct, "frequency": frequencies}
            )

    def count_pieces(pre_tokens: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(tokenizer.count_pieces, pre_tokens.to_numpy(zero_copy_only=False)),
                pa.int64(),
            )
        ]

    partial_counts = map_batches(
        docs.select("text"), count_frequencies, "pre_token binary, frequency long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_column(
        total_counts, "pre_token", count_pieces, "n_pieces long", total_counts.columns
    )


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, max_hot_keys: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.

    BOS and EOS tokens are not counted; an added token that appears in a text counts as one token. Null and empty texts
    have 0 bytes and 0 tokens. Rows with duplicate or null ids are counted separately.

    Per-document pre-token frequencies are joined to the piece counts in two stages. The hot keys (at most
    ``max_hot_keys`` pre-tokens of up to 128 bytes each) are broadcast and joined map-side. Only the remaining rare
    keys are shuffled.
    """
    stats = materialize(pre_token_stats(docs, tokenizer))
    hot_keys_broadcast = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_pre_tokens(stats, max_hot_keys)
    )

    def join_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in pre_tokenize(batches, tokenizer.split):
            matches = pc.index_in(
                window.distinct, hot_keys_broadcast.value["pre_token"]
            )
            n_pieces = (
                hot_keys_broadcast.value["n_pieces"]
                .take(matches)
                .fill_null(0)
                .to_numpy()
            )
            for batch, sequence, sequence_offsets in window.texts:
                codes, frequencies, offsets = value_counts_per_row(
                    sequence, offsets_to_row_indices(sequence_offsets), len(batch)
                )
                is_rare = n_pieces[codes] == 0
                rare = {
                    "pre_token": window.distinct.take(codes[is_rare]),
                    "frequency": frequencies[is_rare],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_bytes": np.diff(flatten_binary_array(batch["text"])[1]),
                        "common_tokens": reduce_rows(
                            np.add, frequencies * n_pieces[codes], offsets
                        ),
                        "rare": list_array(
                            pa.record_batch(rare).to_struct_array(),
                            lengths_to_offsets(is_rare)[offsets],
                        ),
                    }
                )

    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(PARTIAL_COUNTS_SCHEMA)]
    )
    partial_counts = map_batches(docs.select("doc_id", "text"), join_hot_keys, schema)
    # Row ids can change between task attempts, so materialize them before using them as a join key.
    with_row_ids = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )
    joined = with_row_ids.select("row", F.inline("rare")).join(
        stats.drop("frequency"), "pre_token"
    )
    rare_counts = joined.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return with_row_ids.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_frequent_pre_tokens(stats: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent pre-tokens no longer than ``MAX_COMMON_BYTES``.

    The cutoff comes from a frequency histogram, so no single task has to rank all pre-tokens.
    """
    frequency_bin = F.floor(LEVELS_PER_DOUBLING * F.log2("frequency"))
    candidates = stats.filter(F.length("pre_token") <= MAX_COMMON_BYTES)
    histogram = (
        candidates.groupBy(frequency_bin.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    cutoff = (
        histogram["level"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > limit]
        .max(initial=-1)
    )
    return (
        candidates.filter(frequency_bin > int(cutoff))
        .drop("frequency")
        .toArrow()
        .combine_chunks()
    )
