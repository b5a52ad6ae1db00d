"""Ingest and clean incoming trip files, recording the outcome of every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide.operators.cleaning import KEPT, TRIP_TIME_COLUMNS, label_outcomes
from docktide.schemas import DOUBLE, STRING, TRIPS_SCHEMA, TIMESTAMP_NTZ, build_schema
from docktide.streaming.sources import start

LABELLED_TRIPS_SCHEMA = build_schema(
    **{
        field.name: TIMESTAMP_NTZ if field.name in TRIP_TIME_COLUMNS else field.dataType
        for field in TRIPS_SCHEMA
    },
    duration_mins=DOUBLE,
    outcome=STRING,
)


def start_trip_intake(
    trips: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends trips, with parsed timestamps, to a table partitioned by ``outcome``.

    Valid and rejected rows share one file sink, whose metadata log commits them atomically and exactly once.
    """
    writer = label_outcomes(trips).writeStream.format("parquet").partitionBy("outcome")
    return start(writer.option("path", f"{output_dir}/trips"), output_dir, every)


def read_committed_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid trips from all committed batches."""
    return (
        _read_ingested_trips(spark, output_dir)
        .filter(F.col("outcome") == KEPT)
        .drop("outcome")
    )


def read_ingestion_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the ingested rows by ``source_file`` and ``outcome``."""
    return (
        _read_ingested_trips(spark, output_dir)
        .groupBy("source_file", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )


def _read_ingested_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(LABELLED_TRIPS_SCHEMA).parquet(f"{output_dir}/trips")
