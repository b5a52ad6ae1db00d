"""Queries that read raw files and export tables to files."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.functions.clock import month_key
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import net_flow
from docktide.operators.stations import filter_trips_by_station_screening
from docktide.plans.panels import trips_of_archives
from docktide.plans.summaries import export_monthly_flows
from docktide.schemas import PANEL_SCHEMAS, TARGET
from docktide.session import run_concurrently
from docktide.sources.panels import read_panel, write_panel
from docktide.sources.tables import read_table
from docktide.sources.trip_files import (
    DEFAULT_YEARS,
    inventory_of_lines,
    trips_from_lines,
)
from docktide.sources.weather_exports import parse_weather_lines
from docktide.storage import new_scratch_path


def read_trip_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read trips from the CSV files in ZIP archives, using the latest version of each file."""
    return trips_of_archives(
        read_table(spark, data_dir, "trip_archives"),
        output_dir or new_scratch_path(spark),
    )


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trip CSV files into a common schema, regardless of each file's column order."""
    return trips_from_lines(read_table(spark, data_dir, "trip_lines"))


def trip_files_by_year(
    spark: SparkSession, data_dir: str, years: Collection[int] = DEFAULT_YEARS
) -> DataFrame:
    """List the files selected or skipped for the given years, with row counts for the selected files."""
    return inventory_of_lines(read_table(spark, data_dir, "trip_lines"), years)


def read_weather_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten hourly measures from the raw weather exports."""
    return parse_weather_lines(read_table(spark, data_dir, "weather_lines"))


def monthly_flow_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export flows by month for trips between stations that pass screening, and return monthly totals."""
    screened_trips = filter_trips_by_station_screening(
        clean_trips(read_table(spark, data_dir, "trips"))
    )
    return export_monthly_flows(
        net_flow(screened_trips), output_dir or new_scratch_path(spark)
    )


def panel_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel as CSV in all three schemas, then read each back as a trainer would and summarize by month."""
    panel = read_table(spark, data_dir, "station_hours")
    base_dir = output_dir or new_scratch_path(spark)
    export_tasks = [
        partial(_export_layout, panel, schema, base_dir)
        for schema in PANEL_SCHEMAS.values()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, export_tasks))


def _export_layout(panel: DataFrame, layout: StructType, folder: str) -> DataFrame:
    path = f"{folder}/layout_{len(layout)}"
    write_panel(panel, path, layout, "csv")
    exported_panel = read_panel(panel.sparkSession, path, panel_format="csv")
    row_null_count = sum(F.col(name).isNull().cast("int") for name in layout.names)
    return exported_panel.groupBy(
        F.lit(len(layout)).alias("layout"), month_key(F.col("date")).alias("month_key")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("station").alias("stations"),
        F.min("datetime_hour").alias("first_hour"),
        F.max("datetime_hour").alias("last_hour"),
        F.sum(F.abs(TARGET)).alias("abs_demand"),
        F.sum(row_null_count).alias("null_cells"),
    )
