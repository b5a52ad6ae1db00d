from docktide.cli import main
from tests.builders import (
    generate_random_trips,
    make_trip_csv,
    make_weather_csv,
    write_files,
)
from tests.helpers import read_json


def test_end_to_end_from_raw_files_to_ranked_runs(spark, tmp_path, capsys):
    january_csv = make_trip_csv(generate_random_trips(900, "2024-01-01", 30))
    root = write_files(
        tmp_path,
        {
            "trips/202401.csv": january_csv,
            "weather.csv": make_weather_csv("2024-01-01", 99),
        },
    )
    panel_args = ["--panel", f"{root}/build/panel", "--format", "csv"]
    source_args = ["--trips", f"{root}/trips", "--weather", f"{root}/weather.csv"]

    main(
        ["weather-panel", *source_args, "--format", "csv", "--output", f"{root}/build"]
    )
    main(["validate", *panel_args, "--output", f"{root}/checks"])
    assert "false" not in capsys.readouterr().out

    main(
        [
            "train",
            *panel_args,
            "--recipe",
            "weekday-network",
            "--run-id",
            "net",
            "--output",
            f"{root}/runs",
        ]
    )
    main(
        [
            "train-stations",
            *panel_args,
            "--run-id",
            "stations",
            "--output",
            f"{root}/runs",
        ]
    )
    main(
        [
            "score",
            *panel_args,
            "--model",
            f"{root}/runs/net/model",
            "--output",
            f"{root}/scored",
        ]
    )
    assert spark.read.parquet(f"{root}/scored/scored_rows").count() == 4 * 31 * 24

    main(["compare", "--runs", f"{root}/runs", "--output", f"{root}/ranking"])
    metric_rows = spark.read.json(f"{root}/ranking/run_metrics").collect()
    metrics_by_run = {row.run_id: (row.family, row.test_mae) for row in metric_rows}
    assert metrics_by_run["net"] == (
        "mlp",
        read_json(f"{root}/runs/net/metrics.json")["test"]["mae"],
    )
    assert metrics_by_run["stations"][0] == "arimax"
