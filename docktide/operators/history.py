"""Per-station demand history features: four lags and a rolling mean of the previous three hours."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from docktide.operators.ordering import add_lookback_columns
from docktide.schemas import HISTORY_COLUMNS, MAX_LAG_HOURS, LAGS, TARGET


def history_columns(lag_fn: Callable[[int], Column]) -> dict[str, Column]:
    """Return the history features by name, where ``lag_fn(n)`` gives the demand ``n`` steps earlier.

    The rolling mean excludes the current hour and is null if any of its three lags is null.
    """
    lags = {name: lag_fn(offset).cast("double") for name, offset in LAGS.items()}
    return lags | {
        "rolling_mean_3h": (lags["lag_1h"] + lags["lag_2h"] + lags["lag_3h"]) / 3
    }


def add_history_features(
    panel: DataFrame, fill_value: float | None = None
) -> DataFrame:
    """Add row-based history features to a panel, using ``fill_value`` for lags before the start of a series."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return history_columns(
            lambda offset: F.lag(TARGET, offset, fill_value).over(window)
        )

    return add_lookback_columns(
        panel, build_columns, MAX_LAG_HOURS, ["datetime_hour"], by=["station"]
    )


def drop_warmup(panel: DataFrame) -> DataFrame:
    """Drop the rows whose history is incomplete: the first 24 of each station."""
    return panel.dropna(subset=HISTORY_COLUMNS)
