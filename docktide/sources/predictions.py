"""Predictions partitioned by run, so that reports can be rebuilt without the model."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.schemas import PREDICTIONS_SCHEMA
from docktide.storage import exists, replacing_writer


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite only the ``run_id`` partitions present in ``predictions``."""
    writer = replacing_writer(
        predictions.select(*PREDICTIONS_SCHEMA.names), path, whole_table=False
    )
    writer.partitionBy("run_id").parquet(path)


def read_predictions(
    spark: SparkSession, path: str, run_ids: Collection[int] | None = None
) -> DataFrame:
    """Read predictions for the given runs (default: all). Raises ``FileNotFoundError`` if a run is missing."""
    missing_run_ids = [
        run_id
        for run_id in run_ids or ()
        if not exists(spark, f"{path}/run_id={run_id}")
    ]
    if missing_run_ids:
        raise FileNotFoundError(
            f"No stored predictions for the runs {missing_run_ids} in {path}"
        )
    predictions = (
        spark.read.schema(PREDICTIONS_SCHEMA)
        .parquet(path)
        .select(*PREDICTIONS_SCHEMA.names)
    )
    return (
        predictions
        if run_ids is None
        else predictions.filter(F.col("run_id").isin(*run_ids))
    )
