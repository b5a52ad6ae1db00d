"""Store a corpus as a single stream of token ids, in shards that support lookups without decoding all the ids.

Each shard is one file. All numbers are little-endian:

    header    "DTWM", version (u16), planes (u16), documents (u64), tokens (u64)
    sections  each a size (u64) followed by a checksummed Zstandard frame: document ids (i64), their null mask (u8),
              per-document token counts (i64), and then the bit planes of the tokens' wavelet matrix

The directory's ``manifest`` table lists the shards and their start positions in the stream. It is written last.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.llm.arrays import lengths_to_offsets, take_rows
from docktide.llm.frames import map_batches
from docktide.llm.pre_tokens import pre_tokenize
from docktide.llm.vocabularies import (
    ByteLevelTokenizer,
    flatten_ids,
    ids_array,
    ids_type,
)
from docktide.llm.wavelet import BitPlane, WaveletMatrix
from docktide.operators.ordering import add_running_total
from docktide.session import estimate_num_tasks
from docktide.sources.task_files import create_file, require_empty_output_dir, open_file
from docktide.storage import materialize, qualified_path, write_table

MAGIC, VERSION = b"DTWM", 1
HEADER, SECTION_SIZE = "<4sHHQQ", "<Q"
MANIFEST_FOLDER = "manifest"
SHARD_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
TOKENS_PER_TASK = 1 << 24
LOOKUP_BATCH_SIZE = 1 << 16

Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and concatenated tokens of a group of complete documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.lengths.astype("<i8"),
            *(plane.blocks for plane in self.tokens.planes),
        ]
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        frames = (compressor.compress(section.tobytes()) for section in sections)
        header = struct.pack(
            HEADER,
            MAGIC,
            VERSION,
            len(self.tokens.planes),
            len(self.doc_ids),
            self.tokens.length,
        )
        return header + b"".join(
            struct.pack(SECTION_SIZE, len(frame)) + frame for frame in frames
        )

    @classmethod
    def read(cls, path: str) -> "Shard":
        """Read a shard. Raise ``ValueError`` if the file is not a shard, is truncated or fails a checksum."""
        with open_file(path) as stream:
            try:
                magic, version, n_planes, _, n_tokens = _read_struct(HEADER, stream)
                if (magic, version) != (MAGIC, VERSION):
                    raise ValueError(f"{path} is not a token shard")
                ids, null_mask, lengths, *planes = (
                    zstandard.decompress(
                        stream.read(*_read_struct(SECTION_SIZE, stream))
                    )
                    for _ in range(3 + n_planes)
                )
            except (struct.error, zstandard.ZstdError) as error:
                raise ValueError(f"The token shard {path} is damaged") from error
        doc_ids = pa.array(
            np.frombuffer(ids, "<i8"), mask=np.frombuffer(null_mask, bool)
        )
        tokens = WaveletMatrix(
            n_tokens, [BitPlane.from_bytes(plane) for plane in planes]
        )
        return cls(doc_ids, np.frombuffer(lengths, "<i8"), tokens)


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards. Positions are zero-based offsets into the full token stream."""

    folder: str
    manifest: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "TokenStore":
        manifest = spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(
            f"{store_dir}/{MANIFEST_FOLDER}"
        )
        return cls(qualified_path(spark, store_dir), manifest)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``, including the EOS token."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[list]:
            ids = shard.tokens.values()
            offsets = lengths_to_offsets(shard.lengths)
            yield [
                shard.doc_ids,
                shard_start + offsets[:-1],
                shard.lengths,
                ids_array(ids, offsets, packed),
            ]

        return self._ask(
            self.manifest,
            read_documents,
            f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``. Only overlapping shards are read."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[list]:
            for positions in _batched_range(
                max(start - shard_start, 0), min(end - shard_start, shard.tokens.length)
            ):
                yield [shard_start + positions, shard.tokens.access(positions)]

        shards = self.manifest.filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._ask(shards, read_range, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each given ``token_id``."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: Shard, _: int) -> Iterator[list]:
            yield [
                np.array(unique_ids, np.int64),
                np.array([shard.tokens.count(token) for token in unique_ids], np.int64),
            ]

        shard_counts = self._ask(
            self.manifest, count_occurrences, "token_id long, n_occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("n_occurrences").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[list]:
            offsets = lengths_to_offsets(shard.lengths)
            for ranks in _batched_range(0, shard.tokens.count(token_id)):
                positions = shard.tokens.select(token_id, ranks)
                doc_indices = np.searchsorted(offsets, positions, side="right") - 1
                yield [
                    shard_start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - offsets[doc_indices],
                ]

        return self._ask(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[Shard, int], Iterator[list]],
        schema: str,
    ) -> DataFrame:
        """Apply ``query_fn`` to each listed shard and concatenate the results. Each task reads one shard at a time."""
        store_dir = self.folder
        column_names = StructType.fromDDL(schema).names

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                for columns in query_fn(
                    Shard.read(f"{store_dir}/{entry['file']}"), entry["start"]
                ):
                    yield pa.record_batch(columns, column_names)

        n_tasks = estimate_num_tasks(
            shards.sparkSession,
            shards.agg(F.sum("n_tokens")).first()[0] or 0,
            TOKENS_PER_TASK,
        )
        return (
            shards.select("file", "start")
            .repartition(n_tasks)
            .mapInArrow(query_partition, schema)
        )


def write_token_shards(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    output_dir: str,
    eos_id: int = 0,
    shard_tokens: int = 1 << 21,
    bytes_per_task: int = 30 << 20,
) -> TokenStore:
    """Encode each document's full text and write the token ids as shards in a new directory.

    Documents are sorted by ascending ``doc_id`` and terminated by ``eos_id``; a null or empty text is stored as just
    that id. Null ids sort first. Rows with duplicate ids are all stored, ordered by text hash. A shard ends with the
    document that brings it to ``shard_tokens``, so a task buffers only one shard regardless of partition size.
    Each task gets about ``bytes_per_task`` of text, by default enough to fill one pre-token window.
    """
    spark = docs.sparkSession
    output_dir = require_empty_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _build_shards(_encode_documents(batches, tokenizer, eos_id), shard_tokens)
        ):
            file_name = (
                f"shard-{TaskContext.get().partitionId():08}-{shard_index:08}.wm"
            )
            content = shard.to_bytes()
            with create_file(f"{output_dir}/{file_name}") as stream:
                stream.write(content)
            stats = {
                "n_docs": len(shard.doc_ids),
                "n_tokens": shard.tokens.length,
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    # The last key is only a salt that lets a large group of identical rows span multiple partitions.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        tiebreakers
    )
    n_tasks = estimate_num_tasks(
        spark, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, bytes_per_task
    )
    sorted_docs = keyed_docs.repartitionByRange(
        n_tasks, "doc_id", *tiebreakers
    ).sortWithinPartitions("doc_id", *tiebreakers)
    shards = materialize(
        map_batches(sorted_docs.select("doc_id", "text"), write_partition, SHARD_SCHEMA)
    )
    manifest = add_running_total(shards, "start", F.col("n_tokens"), ["file"])
    write_table(
        manifest.withColumn("start", F.col("start") - F.col("n_tokens")),
        f"{output_dir}/{MANIFEST_FOLDER}",
    )
    return TokenStore.open(spark, output_dir)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteLevelTokenizer, eos_id: int
) -> Iterator[Document]:
    for window in pre_tokenize(batches, tokenizer.split):
        token_lookup = flatten_ids(
            map(tokenizer.encode, window.distinct.to_numpy(zero_copy_only=False))
        )
        for batch, *pre_tokens in window.texts:
            ids, offsets = take_rows(*token_lookup, *pre_tokens)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets + np.arange(len(offsets)))
            ):
                yield doc_id, ids_with_eos[start:end]


def _build_shards(documents: Iterator[Document], shard_tokens: int) -> Iterator[Shard]:
    while True:
        buffer, buffered_tokens = [], 0
        while buffered_tokens < shard_tokens and (document := next(documents, None)):
            buffer.append(document)
            buffered_tokens += len(document[1])
        if not buffer:
            return
        doc_ids, tokens = zip(*buffer)
        lengths = np.array([len(ids) for ids in tokens])
        yield Shard(
            pa.array(doc_ids, pa.int64()),
            lengths,
            WaveletMatrix.build(np.concatenate(tokens)),
        )


def _read_struct(fmt: str, stream: pa.NativeFile) -> tuple:
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def _batched_range(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, LOOKUP_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + LOOKUP_BATCH_SIZE, end))
