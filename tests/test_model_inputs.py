import pytest
from pyspark.sql import functions as F

from docktide.operators.features import WEATHER_FEATURES, Scaling
from docktide.operators.splits import BY_DATE, BY_HOUR, TimeSplit, limit_rows_per_split
from docktide.queries.model_inputs import standardized_features, weather_feature_matrix
from docktide.sources.tables import read_table
from tests.builders import make_panel_df, make_station_series
from tests.helpers import assert_same_rows, read_json, settings


@pytest.fixture
def panel(spark):
    """Return an hourly panel for one station covering 30 days and 6 hours."""
    return make_panel_df(spark, make_station_series("A", range(30 * 24 + 6)))


@pytest.mark.parametrize(
    ("basis", "test_rows"), [(BY_HOUR, 7 * 24), (BY_DATE, 6 * 24 + 6)]
)
def test_hour_and_date_splits_differ_on_partial_last_day(panel, basis, test_rows):
    split = TimeSplit.of(panel, basis, validation_days=14)
    row_counts = {
        split_name: getattr(split, split_name)(panel).count()
        for split_name in ("train", "validation", "test")
    }
    assert row_counts == {
        "train": 726 - 336 - test_rows,
        "validation": 336,
        "test": test_rows,
    }
    assert dict(split.label(panel).groupBy("split").count().collect()) == row_counts


def test_split_row_limit_of_none_keeps_all_rows(panel):
    limited_df = limit_rows_per_split(
        panel, TimeSplit.of(panel, BY_HOUR), {"train": 5, "test": None}
    )
    assert dict(limited_df.groupBy("split").max("position").collect()) == {
        "train": 5,
        "test": 168,
    }


def test_feature_matrix_writes_station_ids_and_feature_list(spark, odd_dir, out):
    matrix_df = weather_feature_matrix(spark, odd_dir, out)
    assert_same_rows(
        spark.read.parquet(f"{out}/station_numbers"),
        matrix_df.select("station", "station_id").distinct(),
    )
    assert tuple(read_json(f"{out}/features.json")) == WEATHER_FEATURES


def test_feature_matrix_raises_on_missing_column(spark, panel, tmp_path):
    panel.drop("snow_cm").write.parquet(str(tmp_path / "station_hours.parquet"))
    with pytest.raises(ValueError, match="snow_cm"):
        weather_feature_matrix(spark, str(tmp_path))


def test_scaling_fit_uses_whole_stage_codegen_for_many_columns(spark, monkeypatch):
    def record_plan(df):
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return original_first(df)

    columns = {f"x{scale}": F.col("id") * float(scale) for scale in range(27)} | {
        "gap": F.when(F.col("id") > 0, 5.0)
    }
    wide_df = spark.range(2).withColumns(columns)
    plan_lines = []
    original_first = type(wide_df).first
    monkeypatch.setattr(type(wide_df), "first", record_plan)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scaling = Scaling.fit(wide_df, list(columns))
    expected_stats = {f"x{scale}": scale / 2 for scale in range(27)}
    assert scaling == Scaling(
        2, expected_stats | {"gap": 5.0}, expected_stats | {"gap": 0.0}, ["gap"]
    )
    assert {"*(" in line for line in plan_lines if "HashAggregate" in line} == {True}


def test_saved_scaling_restores_net_demand_from_z_scores(spark, odd_dir, out):
    standardized_df = standardized_features(spark, odd_dir, out)
    net_demand_col = Scaling(**read_json(f"{out}/scaling.json")).restored(
        "net_demand", F.col("z_net_demand")
    )
    restored_df = standardized_df.select(
        "station", "datetime_hour", net_demand_col.alias("net_demand")
    )
    assert_same_rows(
        restored_df,
        read_table(spark, odd_dir, "station_hours").select(*restored_df.columns),
    )
