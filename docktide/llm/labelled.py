"""Size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.sampling import sample_rows
from docktide.storage import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning each distinct ``text``, its 0/1 ``label`` and a ``ticket`` sort key.

    ``labels`` has ``doc_id`` and ``label``. The sample is drawn from the labelled ids independently of partitioning, and
    only sampled texts are shuffled. Null ids and labels are ignored. If an id has multiple texts, the first in sort
    order is used. Conflicting labels for an id or a text are resolved by majority vote, with ties going to 1.
    """
    majority_label = (
        (F.avg(F.col("label").cast("int")) >= 0.5).cast("int").alias("label")
    )
    doc_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(majority_label)
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(sample_rows(matched_labels, max_rows, ["doc_id"]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduped = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(
        deduped.groupBy("text")
        .agg(majority_label)
        .withColumn("ticket", F.xxhash64("text"))
    )
