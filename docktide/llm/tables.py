"""Readers for the Parquet tables in a corpus directory, and the training/held-out split of its labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.sources.tables import table_path

FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns:

    ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
    text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% fold whose labels are excluded from training. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding held-out ids."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )
