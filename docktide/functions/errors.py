"""Aggregate expressions for regression metrics that compare ``y_pred`` with ``y_true``."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_EPSILON = sys.float_info.epsilon
SMAPE_EPSILON = 1e-8


def residual() -> Column:
    return F.col("y_true") - F.col("y_pred")


def n_rows() -> Column:
    return F.count("*")


def mae() -> Column:
    return F.avg(F.abs(residual()))


def mse() -> Column:
    return F.avg(residual() * residual())


def rmse() -> Column:
    return F.sqrt(mse())


def zero_rmse() -> Column:
    """Compute the RMSE of a baseline that always predicts 0."""
    return F.sqrt(F.avg(F.col("y_true") * F.col("y_true")))


def r2() -> Column:
    """Compute the coefficient of determination. A constant target scores 1 if predicted exactly, otherwise 0."""
    target_varies = F.max("y_true") > F.min("y_true")
    return F.when(
        target_varies, 1 - F.try_divide(mse(), F.var_pop("y_true"))
    ).otherwise((mae() == 0).cast("double"))


def mape() -> Column:
    """Compute the mean absolute percentage error as a fraction. Zero targets can make it extremely large."""
    return F.avg(F.abs(residual()) / F.greatest(F.abs("y_true"), F.lit(MAPE_EPSILON)))


def smape() -> Column:
    """Compute the symmetric mean absolute percentage error as a fraction between 0 and 2."""
    return F.avg(
        2 * F.abs(residual()) / (F.abs("y_true") + F.abs("y_pred") + SMAPE_EPSILON)
    )


METRICS = {
    metric.__name__: metric
    for metric in (n_rows, mae, rmse, zero_rmse, r2, mape, smape)
}


def metric_columns(*names: str) -> list[Column]:
    """Return the aggregate expression for each requested metric, aliased to its name."""
    return [METRICS[name]().alias(name) for name in names]
