"""Near-duplicate text detection using MinHash LSH with tensored banding and exact Jaccard verification.

Standard banding computes k minhashes for each of L tables. Tensoring (Andoni and Indyk, 2006) computes m half keys of
k/2 minhashes and uses every pair as a table key, giving L = m(m - 1)/2 tables from about k * sqrt(L/2) minhashes.

Texts that share a table key are candidates. They are verified without enumerating the pairs in any bucket:

1. Exact duplicates are collapsed. Each text is grouped by its pivot, the most central text in its buckets, and is
   compared with that pivot and with its own block of the group. This connects most of a near-duplicate cluster in
   linear time, even a very large one.
2. Texts are regrouped by connected component if it is large, otherwise by pivot. Two groups are compared in tiles if
   they have texts in the same bucket that are neither connected nor already compared. A component is never compared
   with itself, and texts with too many unique shingles to match anything are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.arrays import (
    GOLDEN,
    distinct_per_row,
    list_array,
    mix64,
    reduce_rows,
    offsets_to_row_indices,
)
from docktide.llm.components import find_component_roots, with_component_aggregates
from docktide.llm.frames import (
    content_hash,
    salted_left_join,
    map_batches,
    map_column,
    match_documents,
    slice_batches,
    with_group_aggregates,
)
from docktide.llm.tiles import replicate_to_tiles, assign_blocks
from docktide.llm.words import shingle_hashes, tokenize_whitespace
from docktide.storage import materialize_lookup_table, materialize

# A text's weight is its shingle count divided by this, rounded up, so a block limits both text count and total size.
SHINGLES_PER_WEIGHT = 2048
SHINGLES_PER_PRODUCT = 4096
BLOCK_WEIGHT = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words is a single shingle. A
    text without words has no shingles and never matches. A pair exactly at the threshold is missed with probability at
    most ``miss_rate``, which drops steeply at higher similarity. Each half key combines ``half_key_size`` minhashes.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    half_key_size: int = 4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.miss_rate > 0
            and min(self.width, self.half_key_size) >= 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def n_half_keys(self) -> int:
        """The fewest half keys for a pair at the threshold to share two with probability at least ``1 - miss_rate``."""
        p_match = self.threshold**self.half_key_size
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
            <= self.miss_rate
        )

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator * intersection >= ratio.numerator * union

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes and row offsets of each text's distinct shingles."""
        words = tokenize_whitespace(texts)
        return distinct_per_row(
            *shingle_hashes(words.hashes(), words.bounds, self.width)
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingle count and half keys. Each half key is seeded by its position."""
        hashes, offsets = self.shingle_sets(texts)
        hashes32 = hashes.astype(np.uint32)
        half_keys = np.empty((len(texts), self.n_half_keys), np.uint64)
        seeds = mix64(
            np.arange(1, 1 + 2 * self.half_key_size * self.n_half_keys, dtype=np.uint64)
            * GOLDEN
        )
        for position, permutations in enumerate(
            seeds.astype(np.uint32).reshape(-1, self.half_key_size, 2)
        ):
            key = np.full(len(texts), seeds[position])
            for xor_mask, multiplier in permutations:
                key = mix64(
                    key
                    + reduce_rows(
                        np.minimum, (hashes32 ^ xor_mask) * (multiplier | 1), offsets
                    )
                )
            half_keys[:, position] = key
        key_offsets = np.arange(len(texts) + 1) * self.n_half_keys
        return [
            pa.array(np.diff(offsets)),
            list_array(half_keys.view(np.int64).ravel(), key_offsets),
        ]

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare all texts in a tile by exact Jaccard similarity and link each to the first text in its component."""
        hashes, offsets = self.shingle_sets(tile["text"].combine_chunks())
        sizes = np.diff(offsets)
        n_shared = _intersection_sizes(hashes, offsets)
        roots = find_component_roots(
            *np.nonzero(
                np.triu(self.reached(n_shared, sizes[:, None] + sizes - n_shared), 1)
            ),
            len(sizes),
        )
        edges = pa.table({"key": tile["key"], "other": tile["key"].take(roots)})
        return edges.filter(roots != np.arange(len(roots)))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSettings = MinHashSettings(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` (the content hash) for each row.

    ``component_id`` is the minimum non-null id in the row's connected component, and ``kept`` is true when it equals
    the row's own id. Matching depends only on the text, so duplicate rows get the same result. A row with a null id is
    kept only if its component has no non-null id.
    """
    keyed_docs = docs.select("doc_id", content_hash("text").alias("key"), "text")
    sketch_schema = "n_shingles long, half_keys array<long>"
    sketches = materialize(
        map_column(
            keyed_docs, "text", similarity.sketch, sketch_schema, ["doc_id", "key"]
        )
    )
    dedup_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "half_keys")
    )
    bucket_members = materialize(
        _candidate_buckets(
            sketches.filter("n_shingles > 0").groupBy("key").agg(*dedup_aggs)
        )
    )
    candidates = materialize(
        _group_candidates_by_pivot(
            bucket_members, keyed_docs, max(block_weight // 4, 1)
        )
    )

    edges = materialize(_verify(_build_pivot_tiles(candidates), similarity))
    regrouped = materialize(_regroup_candidates(candidates, edges, block_weight))
    group_pairs = materialize(_unresolved_group_pairs(bucket_members, regrouped))
    if not group_pairs.isEmpty():
        unresolved = regrouped.select("key", "weight", "group").join(
            group_pairs, "group", "left_semi"
        )
        texts = materialize(unresolved.join(candidates.select("key", "text"), "key"))
        matchable = texts.join(
            materialize(_unmatchable_keys(texts, similarity)), "key", "left_anti"
        )
        blocked = materialize(assign_blocks(matchable, F.col("weight"), block_weight))
        edges = edges.unionByName(
            _verify(replicate_to_tiles(blocked, group_pairs), similarity)
        )

    clustered = with_component_aggregates(
        candidates.select("key", "doc_id"), edges, {"component_id": F.min("doc_id")}
    )
    doc_ids = sketches.filter("n_shingles > 0").select(
        "key", F.col("doc_id").alias("component_id")
    )
    min_ids = (
        doc_ids.union(clustered.select(*doc_ids.columns))
        .groupBy("key")
        .agg(F.min("component_id").alias("smallest"))
    )
    component_id = F.coalesce("smallest", "doc_id")
    return salted_left_join(
        sketches.drop("half_keys"), min_ids, "key", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("key").alias("text_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    doc_counts = (
        cluster_near_duplicates(docs, similarity)
        .groupBy("doc_id", "text_key", "kept")
        .count()
    )
    duplicates = materialize(doc_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = match_documents(docs, duplicates, "left_anti")
    duplicates_to_keep = duplicates.filter("kept")
    if duplicates_to_keep.isEmpty():
        return unique_docs
    return unique_docs.union(
        match_documents(docs, duplicates_to_keep, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket that holds multiple texts, each with the bucket's ``pivot``.

    A half key unique to one text cannot be part of a shared table key, so it is dropped before pairs are formed. Each
    remaining half key is replaced by a hash of the set of texts that share it, which merges the many identical buckets
    of a small group. A text's centrality is the total frequency of its shared half keys.
    """
    doc_cols = ["key", "doc_id", "n_shingles"]
    half_keys = sketches.select(*doc_cols, F.explode("half_keys").alias("half_key"))
    key_aggs = {"n_holders": F.count("*"), "holders": F.bit_xor(F.xxhash64("key"))}
    shared_keys = with_group_aggregates(
        half_keys, "half_key", key_aggs, spread_by="key", having=F.col("n_holders") > 1
    )
    per_text = shared_keys.groupBy(*doc_cols).agg(
        F.sum("n_holders").alias("centrality"),
        F.sort_array(F.collect_list("holders")).alias("halves"),
    )

    def hash_with_preceding(half_key: Column, position: Column) -> Column:
        return F.transform(
            F.slice("halves", 1, position),
            lambda preceding_key: F.xxhash64(preceding_key, half_key),
        )

    table_keys = F.array_distinct(F.flatten(F.transform("halves", hash_with_preceding)))
    entries = per_text.select(
        *doc_cols, "centrality", F.explode(table_keys).alias("bucket")
    )
    bucket_aggs = {"size": F.count("*"), "pivot": F.max(F.struct("centrality", "key"))}
    buckets = with_group_aggregates(
        entries, "bucket", bucket_aggs, spread_by="key", having=F.col("size") > 1
    )
    return buckets.select("bucket", "pivot", *doc_cols)


def _group_candidates_by_pivot(
    bucket_members: DataFrame, keyed_docs: DataFrame, block_weight: int
) -> DataFrame:
    """Return one row per candidate with its text, ``weight``, ``group`` (its most central pivot) and ``block``."""
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
    pivot_groups = bucket_members.groupBy("key", "doc_id", weight).agg(
        F.max("pivot")["key"].alias("group")
    )
    join_key = F.struct("doc_id", "key").alias("origin")
    lookup = materialize_lookup_table(
        assign_blocks(pivot_groups, F.col("weight"), block_weight).select("*", join_key)
    )
    return (
        keyed_docs.select(join_key, "text")
        .join(lookup, "origin")
        .drop("origin")
        .dropDuplicates(["key"])
    )


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    tile = F.col("block").alias("tile")
    pivot_keys = (
        candidates.select(tile, F.col("group").alias("key"))
        .filter(F.col("group") != candidates["key"])
        .distinct()
    )
    pivots = salted_left_join(
        pivot_keys, candidates.select("key", "text"), "key", spread_by="tile"
    )
    return candidates.select(tile, "key", "text").unionByName(pivots)


def _regroup_candidates(
    candidates: DataFrame, edges: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each candidate's ``component``, which replaces its pivot ``group`` if it exceeds ``block_weight``."""
    clustered = with_component_aggregates(
        candidates.drop("text"), edges, {"connected": F.sum("weight") > block_weight}
    )
    group_id = F.when(F.col("connected"), F.col("component")).otherwise(F.col("group"))
    hashed_cols = (F.xxhash64(name).alias(name) for name in ("component", "block"))
    return clustered.select(
        "key",
        "weight",
        F.struct("connected", group_id.alias("name")).alias("group"),
        *hashed_cols,
    )


def _unresolved_group_pairs(
    bucket_members: DataFrame, regrouped: DataFrame
) -> DataFrame:
    """Return group pairs, including self-pairs, whose texts in a shared bucket span multiple components and blocks."""
    id_cols = ("component", "block")
    min_max = (F.array(F.min(name), F.max(name)).alias(name) for name in id_cols)
    groups = (
        bucket_members.select("bucket", "key")
        .join(regrouped, "key")
        .groupBy("bucket", "group")
        .agg(*min_max)
    )
    pairs = groups.alias("one").join(groups.alias("other"), "bucket")
    for name in id_cols:
        pairs = pairs.filter(F.size(F.array_union(f"one.{name}", f"other.{name}")) > 1)
    return pairs.select(
        "one.group", F.col("other.group").alias("other_group")
    ).distinct()


def _unmatchable_keys(texts: DataFrame, similarity: MinHashSettings) -> DataFrame:
    """Return keys of texts that would miss the threshold even if one other text had all their non-unique shingles."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = similarity.shingle_sets(batch["text"])
            shingles, first_idx, n_texts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            rows = offsets_to_row_indices(offsets)[first_idx]
            columns = [
                shingles,
                n_texts,
                batch["key"].take(rows),
                np.diff(offsets)[rows],
            ]
            yield pa.record_batch(columns, ["shingle", "n_texts", "key", "n_shingles"])

    schema = "shingle long, n_texts long, key binary, n_shingles long"
    partial_counts = map_batches(texts.select("key", "text"), count_shingles, schema)
    text_aggs = (F.min(name).alias(name) for name in ("key", "n_shingles"))
    unique_shingles = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("n_texts").alias("n_texts"), *text_aggs)
        .filter("n_texts = 1")
    )
    unique_counts = unique_shingles.groupBy("key", "n_shingles").count()
    return unique_counts.filter(
        ~similarity.reached(F.col("n_shingles") - F.col("count"), F.col("n_shingles"))
    ).select("key")


def _verify(tiles: DataFrame, similarity: MinHashSettings) -> DataFrame:
    grouped = tiles.select("tile", "key", "text").groupBy("tile")
    return grouped.applyInArrow(
        lambda tile: similarity.link(tile), "key binary, other binary"
    )


def _intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying the incidence matrix by its transpose."""
    order = np.argsort(hashes)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = np.diff(hashes[order]) == 0
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    n_shared = np.zeros((len(offsets) - 1,) * 2, np.int64)
    chunk_starts = np.flatnonzero(np.diff(columns // SHINGLES_PER_PRODUCT, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk_columns = columns[start:end] % SHINGLES_PER_PRODUCT
        incidence = np.zeros((len(n_shared), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        n_shared += (incidence @ incidence.T).astype(np.int64)
    return n_shared
