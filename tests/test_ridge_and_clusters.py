import numpy as np
import pandas as pd
import pytest

from docktide.models.clusters import cluster_stations
from docktide.operators.features import BASE_FEATURES
from docktide.queries.exploration import station_clusters
from docktide.queries.trainers import ridge_baseline
from tests.helpers import assert_same_rows

POSITIONS_SCHEMA = "station string, lat double, lng double"


@pytest.mark.parametrize("source", ["data_dir", "odd_dir"])
def test_ridge_matches_closed_form_solution(spark, request, source):
    folder = request.getfixturevalue(source)
    panel_pdf = pd.read_parquet(f"{folder}/station_hours.parquet")
    train_mask = (
        panel_pdf.datetime_hour <= panel_pdf.datetime_hour.max() - pd.Timedelta(days=7)
    )
    features = panel_pdf[
        [name for name in BASE_FEATURES if panel_pdf[name][train_mask].nunique() > 1]
    ]
    scaled_features = (features - features[train_mask].mean()) / features[
        train_mask
    ].std(ddof=0)
    x_train = scaled_features[train_mask].to_numpy()
    y_train = panel_pdf.net_demand[train_mask]
    weights = np.linalg.solve(
        x_train.T @ x_train + np.eye(x_train.shape[1]),
        x_train.T @ (y_train - y_train.mean()),
    )
    residuals = panel_pdf.net_demand - scaled_features @ weights - y_train.mean()

    metrics_by_split = {
        row.split: row[1:] for row in ridge_baseline(spark, folder).collect()
    }
    for split, split_residuals in {
        "train": residuals[train_mask],
        "test": residuals[~train_mask],
    }.items():
        assert metrics_by_split[split] == pytest.approx(
            (
                len(split_residuals),
                split_residuals.abs().mean(),
                np.sqrt((split_residuals**2).mean()),
            ),
            rel=1e-10,
        )


def assert_converged(clusters_df, n_clusters):
    pdf = clusters_df.toPandas()
    centers = pdf.groupby("cluster_id")[["lat", "lng"]].mean()
    assert list(centers.index) == list(range(n_clusters))
    np.testing.assert_allclose(
        pdf[["center_lat", "center_lng"]], centers.loc[pdf.cluster_id]
    )
    distances = np.linalg.norm(
        pdf[["lat", "lng"]].to_numpy()[:, None] - centers.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        distances[pdf.index, pdf.cluster_id], distances.min(axis=1), atol=1e-8
    )


def test_sample_stations_form_eight_converged_clusters(spark, data_dir):
    assert_converged(station_clusters(spark, data_dir), 8)


def test_clusters_are_nonempty_and_deterministic_with_outliers_and_duplicates(spark):
    rng = np.random.default_rng(1)
    rows = [
        (f"near {n}", 46 + rng.random() / 100, -33 + rng.random() / 100)
        for n in range(40)
    ]
    rows += [(f"far {n}", 46 - 46 / 10**n, 0.0) for n in range(3)] + [
        (f"same {n}", 46.0, -33.0) for n in range(30)
    ]
    clusters_df = cluster_stations(spark.createDataFrame(rows, POSITIONS_SCHEMA))
    assert_converged(clusters_df, 8)
    assert_same_rows(
        clusters_df,
        cluster_stations(
            spark.createDataFrame(rows[::-1], POSITIONS_SCHEMA).repartition(3)
        ),
    )


def test_cluster_count_is_capped_at_distinct_positions(spark):
    rows = [("A", 1.0, 1.0), ("B", 1.0, 1.0), ("C", 2.0, 1.0)]
    assert_converged(cluster_stations(spark.createDataFrame(rows, POSITIONS_SCHEMA)), 2)
    assert cluster_stations(spark.createDataFrame([], POSITIONS_SCHEMA)).isEmpty()
