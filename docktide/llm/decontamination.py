"""Detect benchmark contamination in training documents using BM25 retrieval and question/answer overlap checks.

Each item's question and answer are separate segments, indexed with BM25 weights computed in Spark. A document's query
contains only the words covered by an n-gram shared with some item, since no other words can match. Block-max WAND
retrieves every segment whose score reaches that of its lowest-scoring possible leak, so retrieval has no false
negatives. BM25 ignores word order, so each retrieved item is then verified by its n-gram overlap with the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    flatten_list_array,
)
from docktide.llm.block_max_wand import BlockMaxIndex
from docktide.llm.frames import (
    column,
    content_hash,
    map_column,
    match_documents,
    with_group_aggregates,
)
from docktide.llm.words import count_known_terms, tokenize_alphanumeric, shingle_hashes
from docktide.storage import materialize_lookup_table, materialize

# BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
SCORE_SCALE = 1 << 20
LEAK_STRUCT = pa.struct(
    {
        "item": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
LEAKS_TYPE = "array<struct<item: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection. Word matching ignores case and punctuation.

    An item's word is matched if it is covered by an n-gram of ``run_words`` words that appears anywhere in the
    document. A leak requires at least ``min_words`` matched words and an overlap of at least ``min_overlap`` with the
    question or the answer. Shorter items are never flagged, since their matches are indistinguishable from chance.

    Each index holds about ``index_words`` benchmark words. Larger benchmarks need one document scan per index.
    """

    run_words: int = 4
    min_words: int = 8
    min_overlap: float = 0.5
    index_words: int = 1_000_000


@dataclass(frozen=True)
class LeakFinder:
    """A segment index for one benchmark shard, with each segment's row in ``items`` and the item n-grams by width.

    Each item stores its hashed ``words`` and their ``shares``: each term's fraction of its segment's self-score.
    """

    index: BlockMaxIndex
    item_of_segment: np.ndarray
    items: pa.RecordBatch
    runs: dict[int, pa.Array]
    settings: LeakSettings

    @classmethod
    def build(
        cls, items: pa.Table, postings: pa.Table, settings: LeakSettings
    ) -> "LeakFinder":
        (items,) = items.sort_by("item").combine_chunks().to_batches()
        words, offsets = flatten_list_array(items["words"])
        rows = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        in_answer = concat_ranges(0, sizes) >= items["question_words"].to_numpy()[rows]
        segments, segment_ids = np.unique(rows << 1 | in_answer, return_inverse=True)
        keys = segment_ids << 32 | np.unique(words, return_inverse=True)[1]
        _, first_idx, posting_ids, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "segment", "term")]
        )
        weights = postings["weight"].to_numpy()
        shares = np.ceil(
            SCORE_SCALE
            * weights[posting_ids]
            / np.bincount(segment_ids[first_idx], weights)[segment_ids]
        )

        thresholds = _min_leak_scores(
            (weights / counts)[posting_ids], segment_ids, sizes[segments >> 1], settings
        )
        # Normalize impacts by their segment's threshold so the search can use a single global threshold.
        impacts = np.ceil(
            SCORE_SCALE * np.minimum(weights / thresholds[segment_ids[first_idx]], 1)
        )
        # Low-threshold segments have the largest impacts. Sorting them first tightens the search bounds early.
        order = np.argsort(thresholds)
        index = BlockMaxIndex.build(
            words[first_idx], np.argsort(order)[segment_ids[first_idx]], impacts
        )

        widths = np.minimum(sizes, settings.run_words)
        ngrams = {}
        for width in np.unique(widths[sizes >= settings.min_words]).tolist():
            mask = widths == width
            ngrams[width] = pa.array(
                np.unique(
                    shingle_hashes(
                        words[mask[rows]], lengths_to_offsets(sizes[mask]), width
                    )[0]
                )
            )
        items = items.append_column("shares", list_array(shares, offsets))
        return cls(index, segments[order] >> 1, items, ngrams, settings)

    def leaks(self, texts: pa.Array) -> list[pa.Array]:
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        shared_ngrams, matched_idx = self._shared_runs(hashes, words.bounds)
        for hit in self._retrieve(
            hashes[matched_idx], np.searchsorted(matched_idx, words.bounds)
        ).to_pylist():
            (item,) = self.items.slice(hit["item"], 1).to_pylist()
            for position, *metrics in self._verify(
                item, [shared_ngrams[row] for row in hit["row_distinct"]]
            ):
                leaks[hit["row_distinct"][position]].append((item["item"], *metrics))
        return [pa.array(leaks, pa.list_(LEAK_STRUCT))]

    def _shared_runs(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[set[int]], np.ndarray]:
        """Return the n-grams each text shares with any item, and the positions of all words they cover."""
        shared_ngrams = [set() for _ in offsets[1:]]
        is_matched = np.zeros(len(hashes), bool)
        for width, item_ngrams in self.runs.items():
            ngrams, ngram_offsets = shingle_hashes(hashes, offsets, width)
            matches = np.flatnonzero(pc.is_in(ngrams, item_ngrams))
            rows = offsets_to_row_indices(np.searchsorted(matches, ngram_offsets))
            is_matched[
                (matches - ngram_offsets[rows] + offsets[rows])[:, None]
                + np.arange(width)
            ] = True
            for row, ngram in zip(rows.tolist(), ngrams[matches].tolist()):
                shared_ngrams[row].add(ngram)
        return shared_ngrams, np.flatnonzero(is_matched)

    def _retrieve(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Table:
        """Return each retrieved item with the texts that reach its question or answer threshold."""
        terms, _, offsets = count_known_terms(
            self.index.terms, hashes.view(np.int64), offsets
        )
        lengths = np.diff(offsets)
        hits = [np.empty((2, 0), np.int64)]
        # Batch queries of similar length, since a search pads every query to the longest one.
        length_buckets = np.frexp(lengths)[1]
        for bucket in np.unique(length_buckets[lengths > 0]):
            rows = np.flatnonzero(length_buckets == bucket)
            query_terms = terms[concat_ranges(offsets[rows], lengths[rows])]
            query_idx, segments, _ = self.index.search(
                query_terms, lengths_to_offsets(lengths[rows]), SCORE_SCALE
            )
            hits.append(np.stack([rows[query_idx], self.item_of_segment[segments]]))
        per_item = pa.table(list(np.hstack(hits)), ["row", "item"]).group_by(
            "item", use_threads=False
        )
        return per_item.aggregate([("row", "distinct")])

    def _verify(
        self, item: dict, text_ngrams: list[set[int]]
    ) -> Iterator[tuple[int, float, float, float]]:
        """Yield the position, score, question overlap and answer overlap of each text contaminated by the item."""
        words = np.array(item["words"]).view(np.uint64)
        shares = np.array(item["shares"])
        width = min(self.settings.run_words, len(words))
        item_ngrams = shingle_hashes(words, np.array([0, len(words)]), width)[
            0
        ].tolist()
        segments = slice(item["question_words"]), slice(item["question_words"], None)
        for position, ngrams in enumerate(text_ngrams):
            if ngrams.isdisjoint(item_ngrams):
                continue
            matched = (
                np.convolve([ngram in ngrams for ngram in item_ngrams], np.ones(width))
                > 0
            )
            overlaps = [
                matched[seg].sum() / max(len(matched[seg]), 1) for seg in segments
            ]
            if (
                matched.sum() >= self.settings.min_words
                and max(overlaps) >= self.settings.min_overlap
            ):
                term_shares = (
                    dict(zip(words[seg][matched[seg]], shares[seg][matched[seg]]))
                    for seg in segments
                )
                yield position, min(
                    max(sum(terms.values()) for terms in term_shares) / SCORE_SCALE, 1.0
                ), *overlaps


def prepare_benchmark_items(
    benchmark: DataFrame, question: str = "text", answer: str | None = None
) -> DataFrame:
    """Return distinct non-empty items with ``item_id``, hashed ``words`` and the ``question_words`` count.

    Without an ``answer`` column, each item is treated as a completion task whose answer is the last quarter of its words.
    """

    def hash_words(texts: pa.Array) -> list[pa.Array]:
        words = tokenize_alphanumeric(texts)
        return [list_array(words.hashes().view(np.int64), words.bounds)]

    full_text = F.concat_ws(" ", *map(column, filter(None, [question, answer])))
    texts = benchmark.select(
        "item_id", column(question).alias("question"), full_text.alias("whole")
    )
    items = map_column(
        texts, "whole", hash_words, "words array<long>", ["item_id", "question"]
    )
    if answer is None:
        question_words = F.ceil(F.size("words") * 3 / 4)
    else:
        items = map_column(
            items, "question", hash_words, "question array<long>", ["item_id", "words"]
        )
        question_words = F.size("question")
    return (
        items.select("item_id", "words", question_words.alias("question_words"))
        .filter("size(words) > 0")
        .distinct()
    )


def bm25_postings(segments: DataFrame, n_segments: int, n_words: int) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each segment's ``words``, given total segment and word counts.

    The other columns, including the ``item`` number, form the segment key and are passed through.
    """
    key_cols = segments.drop("words").columns
    words = segments.select(
        *key_cols, F.size("words").alias("length"), F.explode("words").alias("term")
    )
    term_counts = words.groupBy(*key_cols, "length", "term").count()
    postings = with_group_aggregates(
        term_counts, "term", {"n_having": F.count("*")}, spread_by="item"
    )
    idf = F.log1p((n_segments - F.col("n_having") + 0.5) / (F.col("n_having") + 0.5))
    saturation = F.col("count") + K1 * (
        1 - B + B * F.col("length") * n_segments / n_words
    )
    return postings.select(
        *key_cols,
        "term",
        (idf * F.col("count") * (K1 + 1) / saturation).alias("weight"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per distinct document and leaked item, without shuffling document text.

    ``items`` comes from ``prepare_benchmark_items``. The output has ``doc_id``, ``text_key`` (which distinguishes texts
    with the same id), ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``. The score is the matched
    words' fraction of the question's or the answer's BM25 self-score, whichever fraction is larger. Null and empty
    texts have no leaks.
    """
    numbered_items = materialize(
        items.withColumn("item", F.monotonically_increasing_id())
    )
    keyed_docs = docs.select("doc_id", content_hash("text").alias("text_key"), "text")
    empty_df = keyed_docs.limit(0).select(
        "doc_id", "text_key", F.lit(None).cast(LEAKS_TYPE).alias("leaks")
    )
    scans = (
        map_column(
            keyed_docs,
            "text",
            finder.leaks,
            f"leaks {LEAKS_TYPE}",
            ["doc_id", "text_key"],
        )
        for finder in _build_leak_finders(numbered_items, settings)
    )
    # Materialize each scan before building the next index, so only one index is held at a time.
    contaminated = reduce(
        DataFrame.union,
        (materialize(scan.filter(F.size("leaks") > 0)) for scan in scans),
        empty_df,
    )
    leaks = contaminated.select("doc_id", "text_key", F.inline("leaks")).distinct()
    with_item_ids = leaks.join(
        materialize_lookup_table(numbered_items.select("item", "item_id")), "item"
    )
    return with_item_ids.select(
        "doc_id", "text_key", "item_id", "score", "question_overlap", "answer_overlap"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the maximum score and overlaps (or 0) per row."""
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    per_document = find_leaks(docs, items, settings).groupBy(
        F.struct("doc_id", "text_key").alias("document")
    )
    leak_summary = per_document.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    keyed_docs = docs.select(
        "doc_id",
        F.struct("doc_id", content_hash("text").alias("text_key")).alias("document"),
    )
    return keyed_docs.join(
        materialize_lookup_table(leak_summary), "document", "left"
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metric_cols),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return match_documents(docs, find_leaks(docs, items, settings), "left_anti")


def _build_leak_finders(
    items: DataFrame, settings: LeakSettings
) -> Iterator[LeakFinder]:
    """Yield one finder per shard. Weights come from the whole benchmark, so the shard count does not affect results."""
    question = F.slice("words", 1, F.col("question_words"))
    answer = F.slice("words", F.col("question_words") + 1, F.size("words"))
    all_segments = items.select(
        "item", F.posexplode(F.array(question, answer)).alias("segment", "words")
    )
    segments = all_segments.filter("size(words) > 0")
    n_segments, n_words = segments.agg(F.count("*"), F.sum(F.size("words"))).first()
    if not n_words:
        return
    postings = materialize(bm25_postings(segments, n_segments, n_words))
    n_shards = math.ceil(n_words / settings.index_words)
    for shard in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
        if shard_items := items.filter(in_shard).drop("item_id").toArrow():
            yield LeakFinder.build(
                shard_items, postings.filter(in_shard).toArrow(), settings
            )


def _min_leak_scores(
    weights: np.ndarray,
    segment_ids: np.ndarray,
    item_sizes: np.ndarray,
    settings: LeakSettings,
) -> np.ndarray:
    """Return a lower bound on each segment's leak score: the sum of its k lowest word weights, where k must match.

    ``weights`` and the ascending ``segment_ids`` have one entry per word, with each term's weight divided among its
    occurrences. ``item_sizes`` holds the total word count of each segment's item.
    """
    lengths = np.bincount(segment_ids)
    ranks = concat_ranges(0, lengths)
    n_other_words = (item_sizes - lengths)[segment_ids]
    is_required = (ranks / lengths[segment_ids] < settings.min_overlap) | (
        ranks + n_other_words < settings.min_words
    )
    return np.bincount(
        segment_ids,
        weights[np.lexsort((weights, segment_ids))] * (is_required | (ranks == 0)),
    )
