"""Read hourly weather exports: three preamble lines, a header with units, then one line per hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docktide.functions.clock import WEATHER_TIME_PATTERN, parse_time
from docktide.functions.numbers import parse_number
from docktide.schemas import WEATHER_MEASURES
from docktide.sources.headers import FileHeaders
from docktide.storage import materialize

HEADER_LINE = 4
# Maps export header names (without units) to output column names.
EXPORT_COLUMN_MAPPING = {
    "time": "datetime_hour",
    "temperature_2m": "temp_2m",
    "relative_humidity_2m": "rh_2m",
    "rain": "rain_mm",
    "snowfall": "snow_cm",
    "wind_speed_10m": "wind_kmh",
    "precipitation": "precip_mm",
    "cloud_cover": "cloud_cover",
    "cloud_cover_low": "cloud_low",
    "cloud_cover_mid": "cloud_mid",
    "cloud_cover_high": "cloud_high",
}


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Parse the ten weather measures from a ``(path, line_no, line)`` table, dropping rows with invalid timestamps."""
    header_lines = lines.filter(F.col("line_no") == HEADER_LINE).select(
        "path", F.col("line").alias("header")
    )
    headers = FileHeaders.measure(materialize(header_lines))
    rows = headers.split(
        lines.filter(F.col("line_no") > HEADER_LINE).select("path", "line")
    )
    hourly_weather = headers.bind(
        rows, ["path"], EXPORT_COLUMN_MAPPING, header_name=_strip_unit_suffix
    ).select(
        parse_time(F.col("datetime_hour"), WEATHER_TIME_PATTERN).alias("datetime_hour"),
        *(parse_number(F.col(name)).alias(name) for name in WEATHER_MEASURES),
    )
    return hourly_weather.filter(F.col("datetime_hour").isNotNull())


def read_weather_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read and parse weather exports from the given files or directories."""
    lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Only a file's first lines need exact line numbers, so later splits are numbered from their byte offset.
    line_no = F.col("offset") + F.row_number().over(
        Window.partitionBy("path", "offset").orderBy("position")
    )
    return parse_weather_lines(lines.withColumn("line_no", line_no))


def _strip_unit_suffix(header: Column) -> Column:
    return F.substring_index(header, " (", 1)
