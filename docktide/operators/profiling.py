"""Data profiling: completeness, size, distributions and row previews."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import parse_time
from docktide.functions.text import extract_file_month
from docktide.operators.cleaning import KEPT, label_outcomes
from docktide.operators.density import kernel_density, bandwidth_stats
from docktide.operators.keys import labels_table
from docktide.operators.ordering import top_n_per_group, add_running_total
from docktide.schemas import WEATHER_MEASURES
from docktide.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Sketch sizes: a rank error of 1 in 10,000, and 2**14 buckets for a standard error of 0.8% in distinct counts.
PERCENTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 14
PANEL_ORDERINGS = {
    "station": ("station", "datetime_hour"),
    "time": ("datetime_hour", "station"),
}


def profile_nulls(df: DataFrame) -> DataFrame:
    """Report each column's data type, null count and null percentage, ranked by descending null count."""
    column_stats = [
        F.struct(
            F.count(name).alias("filled"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
        )
        for name, dtype in df.dtypes
    ]
    totals = df.agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.array(*column_stats)).alias("columns"),
    )
    null_count = F.col("n_rows") - F.col("column.filled")
    return totals.select(
        "n_rows", F.posexplode("columns").alias("index", "column")
    ).select(
        "column.column_name",
        "column.data_type",
        null_count.alias("null_count"),
        F.try_divide(null_count * 100, "n_rows").alias("null_pct"),
        (F.col("index") + 1).alias("rank"),
    )


def summarize_monthly_batches(trips: DataFrame) -> DataFrame:
    """Report the row count, valid start time range and approximate distinct rides and stations per raw monthly batch."""

    def hll_sketch(name: str) -> Column:
        return F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS)

    parsed = trips.withColumn("started_at", parse_time(F.col("started_at")))
    return parsed.groupBy(
        extract_file_month(F.col("source_file")).alias("file_month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.hll_sketch_estimate(hll_sketch("ride_id")).alias("rides"),
        F.hll_sketch_estimate(
            F.hll_union(
                hll_sketch("start_station_name"), hll_sketch("end_station_name")
            )
        ).alias("stations"),
    )


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's size, time range, min and max series length, and count of rows missing weather."""
    is_missing_weather = reduce(
        operator.or_, (F.col(name).isNull() for name in WEATHER_MEASURES)
    )
    station_stats = panel.groupBy("station").agg(
        F.count("*").alias("n_rows"),
        F.min("datetime_hour").alias("first_hour"),
        F.max("datetime_hour").alias("last_hour"),
        F.count_if(is_missing_weather).alias("lacking"),
    )
    return station_stats.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count("station").alias("stations"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.min("n_rows").alias("min_station_rows"),
        F.max("n_rows").alias("max_station_rows"),
        F.coalesce(F.sum("lacking"), F.lit(0)).alias("rows_missing_weather"),
    )


def compute_approx_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact moments and approximate quartiles of numeric columns in one scan, without shuffling raw values."""

    def summarize_column(name: str) -> Column:
        value = F.col(name).cast("double")
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), PERCENTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("minimum"),
            *(
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("maximum"),
        )

    return df.agg(F.array(*map(summarize_column, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def compute_exact_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments, exact interpolated quartiles and the share of zeros for numeric columns.

    Spark's ``percentile`` collects all distinct values of a column in one task. To avoid that, this counts value
    frequencies in one scan and uses cumulative counts to locate the two values around each quartile.
    """
    value = F.col("value")
    count = F.col("count")
    n_values = F.col("n_values")
    unpivoted = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("index", "value")
    ).dropna()
    value_counts = materialize(unpivoted.groupBy("index", "value").count())
    totals = value_counts.groupBy("index").agg(
        F.sum(count).alias("n_values"), F.sum(value * count).alias("total")
    )
    # Safe to broadcast: one row per column.
    means = F.broadcast(
        totals.select("index", n_values, (F.col("total") / n_values).alias("mean"))
    )

    cumulative_counts = add_running_total(
        value_counts, "up_to", count, ["value"], by=["index"]
    )
    summaries = (
        cumulative_counts.join(means, "index")
        .groupBy("index", "n_values", "mean")
        .agg(
            F.sqrt(
                F.try_divide(F.sum(count * (value - F.col("mean")) ** 2), n_values - 1)
            ).alias("stddev"),
            F.min(value).alias("minimum"),
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("maximum"),
            (F.sum(F.when(value == 0, count).otherwise(0)) / n_values).alias(
                "zero_share"
            ),
        )
    )
    column_names = labels_table(df.sparkSession, columns).toDF("index", "column_name")
    return (
        column_names.join(summaries, "index", "left")
        .drop("index")
        .fillna({"n_values": 0})
    )


def compute_duration_density(trips: DataFrame, max_minutes: int = 120) -> DataFrame:
    """Estimate the trip duration density at each whole minute, before (``raw``) and after cleaning (``clean``)."""
    populations = F.when(F.col("outcome") == KEPT, F.lit(["raw", "clean"])).otherwise(
        F.lit(["raw"])
    )
    labeled = label_outcomes(trips).dropna(subset=["started_at", "ended_at"])
    durations = labeled.select(
        F.col("duration_mins").alias("value"),
        F.explode(populations).alias("population"),
    )
    stats = bandwidth_stats(durations, "population")
    densities = kernel_density(
        durations, stats, "population", F.lit(0.0), F.lit(1.0), max_minutes + 1
    )
    return densities.select(
        "population",
        F.col("point").alias("minute"),
        F.col("n_values").alias("n_trips"),
        "bandwidth",
        "density",
    )


def preview_panel(
    panel: DataFrame,
    n: int = 5,
    orderings: Mapping[str, Sequence[str]] = PANEL_ORDERINGS,
) -> DataFrame:
    """Return the first and last ``n`` rows for each ordering, without a full sort of the panel."""
    previews = []
    for ordering, order in orderings.items():
        sides = {"first": panel, "last": panel.orderBy(*map(F.desc, order)).limit(n)}
        for side, df in sides.items():
            label_cols = (
                F.lit(ordering).alias("ordering"),
                F.lit(side).alias("side"),
                F.col("position").cast("int"),
            )
            previews.append(
                top_n_per_group(df, n, "position", order).select(
                    *label_cols, *panel.columns
                )
            )
    return reduce(DataFrame.unionByName, previews)


def _interpolated_quantile(probability: float) -> Column:
    """Return an aggregate that linearly interpolates the quantile at ``probability`` from cumulative value counts."""
    position = (F.col("n_values") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("up_to") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
