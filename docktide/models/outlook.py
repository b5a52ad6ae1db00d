"""Recursive multi-step forecasting, which feeds a one-hour model's predictions back in as lag features.

Lags before a forecast's first hour use observed demand, or 0 if it is missing; later lags use the forecast's own
predictions. Each forecast is a single row holding its last 24 hours of demand, so the steps need no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.calendar import calendar_columns
from docktide.functions.clock import add_hours, time_literal, whole_hours_between
from docktide.models.pooled import PooledModel
from docktide.operators.history import history_columns
from docktide.operators.splits import TimeSplit
from docktide.schemas import COORDINATE_COLUMNS, MAX_LAG_HOURS, TARGET


def forecast_next_hours(
    model: PooledModel, panel: DataFrame, hours: int = 3
) -> DataFrame:
    """Forecast each station present in the panel's last hour, returning one row per station and ``horizon``."""
    last_hour = time_literal(panel.agg(F.max("datetime_hour")).first()[0])
    hour = F.col("datetime_hour")
    recent_demand = (
        F.coalesce(
            F.max(F.when(hour == add_hours(last_hour, -lag), F.col(TARGET))), F.lit(0.0)
        )
        for lag in range(MAX_LAG_HOURS)
    )
    last_day = panel.filter(hour > add_hours(last_hour, -MAX_LAG_HOURS)).groupBy(
        "station"
    )
    stations = last_day.agg(
        add_hours(F.max(hour), 1).alias("from_hour"),
        *(F.max_by(column, hour).alias(column) for column in COORDINATE_COLUMNS),
        F.array(*recent_demand).alias("recent"),
    )
    active_stations = stations.filter(F.col("from_hour") > last_hour)
    return _with_forecast_steps(model, active_stations, hours).select(
        "station", F.inline("steps")
    )


def replay_forecasts(
    model: PooledModel, panel: DataFrame, split: TimeSplit, hours: int = 3
) -> DataFrame:
    """Backtest a forecast starting at each test row's hour, ``from_hour``, using only the demand before that hour.

    ``predicted_change`` is the sum of ``pred_1``, ``pred_2``, etc. ``actual_change`` is the observed total, or null if
    any of the forecast hours is missing from the panel.
    """
    cutoff = time_literal(split.test_cutoff)
    hour_idx = whole_hours_between(cutoff, F.col("datetime_hour"))
    # Each window partition holds one station's test week and the preceding day.
    window = (
        Window.partitionBy("station")
        .orderBy(hour_idx)
        .rangeBetween(-MAX_LAG_HOURS, hours - 1)
    )
    df = panel.filter(F.col("datetime_hour") > add_hours(cutoff, -MAX_LAG_HOURS))
    df = df.withColumn(
        "demand",
        F.map_from_entries(F.collect_list(F.struct(hour_idx, TARGET)).over(window)),
    )
    demand = {
        offset: F.try_element_at("demand", hour_idx + offset)
        for offset in range(-MAX_LAG_HOURS, hours)
    }
    origins = split.test(df).select(
        "station",
        *COORDINATE_COLUMNS,
        F.col("datetime_hour").alias("from_hour"),
        F.array(
            *(F.coalesce(demand[-1 - lag], F.lit(0.0)) for lag in range(MAX_LAG_HOURS))
        ).alias("recent"),
        sum(demand[step] for step in range(hours)).alias("actual_change"),
    )
    return _with_forecast_steps(model, origins, hours).select(
        "station",
        "from_hour",
        *(
            F.col("steps")[step].y_pred.alias(f"pred_{step + 1}")
            for step in range(hours)
        ),
        F.col("steps")[hours - 1].cumulative.alias("predicted_change"),
        "actual_change",
    )


def _with_forecast_steps(
    model: PooledModel, origins: DataFrame, hours: int
) -> DataFrame:
    """Add a ``steps`` array of hourly forecasts starting at ``from_hour``, given ``recent`` demand (latest first)."""
    df = origins.withColumn("cumulative", F.lit(0.0))
    step_columns = [f"step_{horizon}" for horizon in range(1, hours + 1)]
    for horizon, step_column in enumerate(step_columns, start=1):
        forecast_hour = add_hours(F.col("from_hour"), horizon - 1)
        features = calendar_columns(forecast_hour) | history_columns(
            lambda lag: F.col("recent")[lag - 1]
        )
        df = model.predict(
            df.drop("y_pred").withColumns(features | {"datetime_hour": forecast_hour})
        )
        df = df.withColumns(
            {
                "cumulative": F.col("cumulative") + F.col("y_pred"),
                "recent": F.concat(F.array("y_pred"), "recent"),
            }
        )
        result = F.struct(
            F.lit(horizon).alias("horizon"),
            "datetime_hour",
            "lag_1h",
            "lag_24h",
            "y_pred",
            "cumulative",
        )
        df = df.withColumn(step_column, result)
    return df.withColumn("steps", F.array(*step_columns))
