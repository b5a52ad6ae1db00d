"""DuckDB reference SQL for the exact ``scorecards`` queries. Samples and densities are tested with property checks."""

from docktide.queries.common_sql import MAE, R2, RMSE, SPLIT_PANEL_CTES

_HOLDOUT_CTES = f"""
finite AS (SELECT * FROM predictions WHERE isfinite(y_pred)),
holdouts AS (SELECT * FROM finite WHERE split = 'test'),
station_errors AS (
    SELECT run_id, station, count(*) AS n_rows, {MAE} AS mae, {RMSE} AS rmse FROM holdouts GROUP BY ALL)"""

NAIVE_BASELINES = f"""
WITH {SPLIT_PANEL_CTES}
SELECT model, count(*) AS n_rows, {MAE} AS mae, {RMSE} AS rmse, {R2} AS r2
FROM (SELECT net_demand AS y_true, unnest(['zero', 'lag_1h', 'lag_24h', 'rolling_mean_3h']) AS model,
          unnest([0, lag_1h, lag_24h, rolling_mean_3h]) AS y_pred
      FROM panel WHERE split_by_hour = 'test')
GROUP BY ALL"""

MODEL_VERSUS_BASELINES = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, model, count(*) AS n_rows, max(usable) - count(*) AS unmatched_rows, {MAE} AS mae, {RMSE} AS rmse
FROM (SELECT run_id, usable, y_true, unnest(['stored', 'zero', 'lag_1h', 'lag_24h', 'rolling_mean_3h']) AS model,
          unnest([y_pred, 0, lag_1h, lag_24h, rolling_mean_3h]) AS y_pred
      FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS usable FROM holdouts)
      JOIN station_hours USING (station, datetime_hour))
GROUP BY ALL"""

NONZERO_DEMAND_METRICS = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, count(*) AS n_rows, count(*) / max(usable) AS nonzero_share, {MAE} AS mae, {RMSE} AS rmse, {R2} AS r2
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS usable FROM holdouts)
WHERE y_true <> 0 GROUP BY ALL"""

ERROR_BY_HOUR = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, hour(datetime_hour)::INT AS hour, count(*) AS n_rows, {MAE} AS mae FROM holdouts GROUP BY ALL"""

ERROR_BY_STATION = f"""
WITH {_HOLDOUT_CTES}
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9), station))::INT AS rank FROM station_errors"""

BEST_AND_WORST_STATIONS = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, side, rank::INT AS rank, station, mae
FROM (SELECT *, 'best' AS side, row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9), station) AS rank
      FROM station_errors
      UNION ALL
      SELECT *, 'worst', row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9) DESC, station)
      FROM station_errors)
WHERE rank <= 10"""

STATION_MEAN_VERSUS_POOLED_ERROR = f"""
WITH {_HOLDOUT_CTES}
SELECT *
FROM (SELECT run_id, count(*) AS n_rows, count(DISTINCT station) AS stations, {MAE} AS pooled_mae, {RMSE} AS pooled_rmse
      FROM holdouts GROUP BY ALL)
JOIN (SELECT run_id, avg(mae) AS station_mean_mae, avg(rmse) AS station_mean_rmse FROM station_errors GROUP BY ALL)
    USING (run_id)"""

GENERALIZATION_GAP = f"""
WITH {_HOLDOUT_CTES},
sides AS (SELECT run_id, split, count(*) AS n_rows, {MAE} AS mae, {RMSE} AS rmse FROM finite GROUP BY ALL)
SELECT run_id, coalesce(train.n_rows, 0) AS train_rows, coalesce(test.n_rows, 0) AS test_rows,
    train.mae AS train_mae, test.mae AS test_mae, train.rmse AS train_rmse, test.rmse AS test_rmse,
    test.mae - train.mae AS mae_gap, test.rmse - train.rmse AS rmse_gap
FROM (SELECT * FROM sides WHERE split = 'train') train
FULL JOIN (SELECT * FROM sides WHERE split = 'test') test USING (run_id)"""

FORECAST_LINE_PLOT = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, row_number() OVER (PARTITION BY run_id, station ORDER BY datetime_hour) AS position,
    station, datetime_hour, y_true, y_pred
FROM holdouts"""

SCALED_FORECAST_SHAPE = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, station, datetime_hour, (row_number() OVER (series ORDER BY datetime_hour) - 1)::INT AS step,
    (y_true - min(y_true) OVER series) / (max(y_true) OVER series - min(y_true) OVER series + 1e-12) AS actual_scaled,
    (y_pred - min(y_pred) OVER series) / (max(y_pred) OVER series - min(y_pred) OVER series + 1e-12) AS forecast_scaled
FROM holdouts WINDOW series AS (PARTITION BY run_id, station)"""

DISPATCH_PRIORITY_LIST = f"""
WITH {_HOLDOUT_CTES}
SELECT *, (row_number() OVER (PARTITION BY run_id, from_hour ORDER BY predicted_change, station))::INT AS priority
FROM (SELECT a.run_id, a.datetime_hour AS from_hour, a.station, a.y_pred + b.y_pred + c.y_pred AS predicted_change
      FROM holdouts a
      JOIN holdouts b ON b.run_id = a.run_id AND b.station = a.station
          AND b.datetime_hour = a.datetime_hour + INTERVAL 1 HOUR
      JOIN holdouts c ON c.run_id = a.run_id AND c.station = a.station
          AND c.datetime_hour = a.datetime_hour + INTERVAL 2 HOUR)
WHERE predicted_change < -5"""

FORECAST_REPORT_REBUILD = f"""
WITH {_HOLDOUT_CTES}
SELECT run_id, split, count(*) AS n_rows, {MAE} AS mae, {RMSE} AS rmse, {R2} AS r2,
    avg(abs(y_true - y_pred) / greatest(abs(y_true), 2.220446049250313e-16)) AS mape,
    avg(2 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred) + 1e-8)) AS smape
FROM finite GROUP BY ALL"""


def _extract_metric_sql(metric: str) -> str:
    candidate_exprs = (
        f"CASE WHEN json_type(document, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        f" THEN json_extract_string(document, '{path}')::DOUBLE END"
        for path in (
            f"$.test_{metric}",
            f"$.test.{metric}",
            f"$.model_metrics.{metric}",
            f"$.{metric}",
        )
    )
    return f"coalesce({', '.join(candidate_exprs)})"


RUN_REPORT_COMPARISON = rf"""
WITH parsed AS (
    SELECT *, {_extract_metric_sql("mae")} AS test_mae, {_extract_metric_sql("rmse")} AS test_rmse
    FROM (SELECT *, CASE WHEN json_valid(report) AND regexp_matches(report, '^\s*[{{]') THEN report END AS document
          FROM run_reports))
SELECT run_id, family,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN test_mae IS NULL THEN 'no_metrics' ELSE 'ok' END AS status,
    test_mae, test_rmse,
    CASE WHEN test_mae IS NOT NULL
         THEN row_number() OVER (PARTITION BY family ORDER BY test_mae NULLS LAST, run_id) END::INT AS family_rank,
    test_mae < 1 AS meets_target
FROM parsed"""
