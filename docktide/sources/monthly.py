"""Read and write station-hour Parquet tables partitioned by the month of ``datetime_hour``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docktide.functions.clock import month_key
from docktide.schemas import FLOWS_SCHEMA, STATION_HOUR_KEY, STRING
from docktide.storage import replacing_writer

MONTH_KEY = "month_key"


def add_month_key(df: DataFrame) -> DataFrame:
    """Derive the ``yyyyMM`` partition column from ``datetime_hour``, unless it already exists."""
    return (
        df
        if MONTH_KEY in df.columns
        else df.withColumn(MONTH_KEY, month_key(F.col("datetime_hour")))
    )


def write_monthly_table(df: DataFrame, path: str) -> None:
    """Overwrite the entire table, partitioned by month."""
    replacing_writer(add_month_key(df), path).partitionBy(MONTH_KEY).parquet(path)


def overwrite_month_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the month partitions present in ``df``."""
    replacing_writer(add_month_key(df), path, whole_table=False).partitionBy(
        MONTH_KEY
    ).parquet(path)


def read_monthly_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table with its ``month_key`` column; filtering on it enables partition pruning."""
    return spark.read.schema(
        StructType([*schema, StructField(MONTH_KEY, STRING)])
    ).parquet(path)


def write_monthly_flows(flows: DataFrame, path: str) -> DataFrame:
    """Write flows sorted by station and hour across each month's files (in file name order), and read them back.

    The sort uses range partitioning, which distributes each month across tasks according to its size.
    """
    write_monthly_table(
        add_month_key(flows.select(*FLOWS_SCHEMA.names)).orderBy(
            MONTH_KEY, *STATION_HOUR_KEY
        ),
        path,
    )
    return read_monthly_table(flows.sparkSession, path, FLOWS_SCHEMA)
