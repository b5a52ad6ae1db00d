"""Predefined corpus jobs with the signature ``query(spark, data_dir)``. Each processes its input tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import (
    byte_bpe,
    captures,
    decontamination,
    embedding_dedup,
    minhash,
    quality,
    token_counts,
    token_shards,
    toxicity,
    warc,
)
from docktide.llm.tables import is_held_out, read_corpus_table, read_training_labels
from docktide.llm.vocabularies import ByteLevelTokenizer, vocabulary_path
from docktide.storage import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out fold's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_predictions(toxicity.score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document by its weighted fraction of high-quality labelled neighbours outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_predictions(quality.score_quality(docs, model), threshold)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.cluster_near_duplicates(
        docs, minhash.MinHashSettings(width, threshold)
    ).drop("text_key")


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether deduplication keeps it."""
    return embedding_dedup.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote benchmark items, with the matched item ids (comma-separated) and degree of overlap."""
    items = decontamination.prepare_benchmark_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    flagged = decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"), items
    )
    return flagged.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, ByteLevelTokenizer(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def token_shard_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet matrix shards, then read back each document's start position, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = ByteLevelTokenizer(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    stored_docs = token_shards.write_token_shards(
        docs, tokenizer, new_scratch_path(spark)
    ).documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and the digests of its ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's payload size, digest and record type."""
    output_dir = new_scratch_path(spark)
    warc.write_records(
        captures.build_page_records(read_corpus_table(spark, data_dir, "pages")),
        output_dir,
    )
    record_stats = warc.read_records(spark, output_dir).select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", F.col("payload")).alias("payload"),
    )
    payload_record = F.coalesce("original.response", "response")
    return captures.resolve_revisits(captures.assemble_captures(record_stats)).select(
        captures.extract_page_id(F.col("metadata")).alias("page_id"),
        *(
            payload_record[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "response.record_type",
        captures.extract_page_id(F.col("original.metadata")).alias("refers_to"),
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
