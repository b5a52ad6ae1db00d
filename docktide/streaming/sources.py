"""Read incoming trip files as a stream and start streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docktide.functions.numbers import parse_number
from docktide.functions.text import file_name, source_file_path
from docktide.schemas import STRING, TRIP_COORDINATES, TRIPS_SCHEMA, build_schema
from docktide.sources.headers import CSV_DIALECT, unless_missing


def read_trip_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw trips from the Parquet or CSV files arriving under ``path``, using ``TRIPS_SCHEMA``.

    CSV files must have the standard header; a mismatch fails the query rather than misaligning columns.
    """
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    if file_format != "csv":
        return reader.schema(TRIPS_SCHEMA).format(file_format).load(path)
    fields = [name for name in TRIPS_SCHEMA.names if name != "source_file"]
    string_schema = build_schema(**dict.fromkeys(fields, STRING))
    rows = reader.schema(string_schema).csv(
        path, header=True, enforceSchema=False, **CSV_DIALECT
    )
    return rows.select(
        *(
            (parse_number if name in TRIP_COORDINATES else unless_missing)(
                F.col(name)
            ).alias(name)
            for name in fields
        ),
        file_name(source_file_path()).alias("source_file"),
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<output_dir>/checkpoint`` and resumes from there on restart.

    The query polls for new files every ``trigger_interval`` (e.g. "5 minutes"). If None, it processes the
    available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
