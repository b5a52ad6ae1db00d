"""Ridge regression, the linear baseline."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.models.inputs import ModelInputs
from docktide.schemas import TARGET


def fit_ridge(
    train: DataFrame, features: tuple[str, ...], penalty: float = 1.0
) -> Column:
    """Fit a ridge regression and return its prediction as a column expression.

    Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights.
    Weights apply to standardized features; constant features are ignored, and the intercept is not penalized.
    """
    scaling = ModelInputs.fit(train, features).scaling
    terms = [
        scaling.standardized(name) for name in features if scaling.deviations[name]
    ]
    if not terms or not scaling.deviations[TARGET]:
        return F.lit(scaling.means[TARGET])
    # MLlib averages the loss over the rows and divides the penalty by the label's standard deviation.
    reg_param = penalty * scaling.deviations[TARGET] / scaling.n_rows
    labeled_df = train.select(
        array_to_vector(F.array(*terms)).alias("features"), F.col(TARGET).alias("label")
    )
    model = LinearRegression(
        solver="normal", regParam=reg_param, elasticNetParam=0.0
    ).fit(labeled_df)
    return sum(
        (term * weight for term, weight in zip(terms, model.coefficients.tolist())),
        F.lit(model.intercept),
    )
