"""Build dispatch lists from forecasts and identify stations prone to bike shortages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.functions.clock import add_hours
from docktide.operators.evaluation import RANKING_DECIMALS
from docktide.operators.ordering import add_lookback_columns, add_row_number
from docktide.schemas import TARGET
from docktide.storage import materialize


def dispatch_list(
    forecasts: DataFrame, by: Sequence[str] = (), hours: int = 3, max_loss: float = 5.0
) -> DataFrame:
    """For each hour, rank the stations forecast to lose more than ``max_loss`` bikes over the next ``hours``.

    The largest loss ranks first. A station is listed only if every clock hour in the horizon has a forecast.
    """

    def horizon_columns(desc_window: WindowSpec) -> dict[str, Column]:
        change = sum(
            (F.lag("y_pred", offset).over(desc_window) for offset in range(1, hours)),
            F.col("y_pred"),
        )
        last_hour = F.lag("datetime_hour", hours - 1).over(desc_window)
        return {
            "predicted_change": F.when(
                last_hour == add_hours(F.col("datetime_hour"), hours - 1), change
            )
        }

    changes = add_lookback_columns(
        forecasts,
        horizon_columns,
        hours - 1,
        [F.desc("datetime_hour")],
        [*by, "station"],
    ).select(
        *by, F.col("datetime_hour").alias("from_hour"), "station", "predicted_change"
    )
    return _rank_by_priority(changes, by, max_loss)


def flag_dispatches(forecasts: DataFrame, max_loss: float = 5.0) -> DataFrame:
    """Add ``priority`` (null if unlisted) and a ``needed`` flag based on ``actual_change`` to backtest forecasts."""
    unlisted = forecasts.filter(F.col("predicted_change") >= -max_loss)
    flagged = _rank_by_priority(forecasts, (), max_loss).unionByName(
        unlisted, allowMissingColumns=True
    )
    return flagged.withColumn("needed", F.col("actual_change") < -max_loss)


def dispatch_outcomes(flagged: DataFrame) -> DataFrame:
    """Count hits, false alarms and misses among the rows with a known outcome."""
    listed = F.col("priority").isNotNull()
    needed = F.col("needed")
    outcomes = {
        "hits": listed & needed,
        "false_alarms": listed & ~needed,
        "misses": ~listed & needed,
    }
    return flagged.agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )


def inventory_swings(panel: DataFrame) -> DataFrame:
    """Summarize and rank each station's peak daily inventory drop and rise relative to the start of the day."""
    # Each window partition is bounded to one station-day.
    balance = F.sum(TARGET).over(
        Window.partitionBy("station", "date").orderBy("datetime_hour")
    )
    daily = (
        panel.withColumn("balance", balance)
        .groupBy("station", "date")
        .agg(
            F.sum(TARGET).alias("change"),
            F.abs(F.least(F.min("balance"), F.lit(0.0))).alias("drop"),
            F.greatest(F.max("balance"), F.lit(0.0)).alias("rise"),
        )
    )
    metrics = {"days": F.count("*"), "mean_change": F.avg("change")}
    for direction in ("drop", "rise"):
        metrics |= {
            f"mean_{direction}": F.avg(direction),
            f"max_{direction}": F.max(direction),
        }
    stations = materialize(
        daily.groupBy("station").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    for direction in ("drop", "rise"):
        ranked = add_row_number(
            stations,
            "rank",
            [F.round(f"mean_{direction}", RANKING_DECIMALS).desc(), "station"],
        )
        stations = ranked.withColumn(
            f"{direction}_rank", F.col("rank").cast("int")
        ).drop("rank")
    return stations


def _rank_by_priority(
    changes: DataFrame, by: Sequence[str], max_loss: float
) -> DataFrame:
    at_risk = materialize(changes.filter(F.col("predicted_change") < -max_loss))
    ranked = add_row_number(
        at_risk, "priority", ["predicted_change", "station"], [*by, "from_hour"]
    )
    return ranked.withColumn("priority", F.col("priority").cast("int"))
