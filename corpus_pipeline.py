"""Turn raw documents into token ids for training: filter toxicity, deduplicate, decontaminate, redact and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and benchmark,
and processes the full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import byte_bpe, decontamination, minhash, secret_scan, toxicity
from docktide.llm.queries import RANK_FILE
from docktide.llm.tables import read_corpus_table, read_training_labels
from docktide.llm.vocabularies import vocabulary_path
from docktide.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Keeps all rows if there are no labels."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(
            training_docs, read_training_labels(spark, sf_dir, "toxic")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Texts without words are not treated as duplicates of each other.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashSettings(width=5, threshold=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are kept."""
    benchmark_items = decontamination.prepare_benchmark_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for a null text). No rows are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` for each row. Null and empty texts produce no tokens."""
    return byte_bpe.encode_texts(
        docs, byte_bpe.Vocabulary.read(vocabulary_path(RANK_FILE))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
