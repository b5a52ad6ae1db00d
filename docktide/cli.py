"""The whole jobs as commands: ``python -m docktide <command> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docktide.plans import panels, station_forecasts, training
from docktide.plans.run_reports import compare_runs
from docktide.plans.validation import validate_saved_panel
from docktide.session import build_session
from docktide.sources.panels import PANEL_FORMATS, read_panel
from docktide.sources.reports import read_metric_files
from docktide.sources.trip_files import DEFAULT_YEARS


def weather_panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the 30-column panel and its summaries from trip files and weather exports."""
    panels.build_weather_panel_from_files(
        spark, args.trips, args.weather, args.years, args.output, args.format
    )


def demand_panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and validate the 18-column panel from a folder of ZIP archives."""
    panels.build_demand_panel_from_archives(
        spark, args.archives, args.output, args.format
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the 14 checks on a saved panel and write their report."""
    validate_saved_panel(spark, args.panel, args.output, args.format).show(
        truncate=False
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one model for all stations, and report on the panel's last week."""
    recipe = training.TRAINING_CONFIGS[args.recipe]
    run = training.train_from_path(
        spark, args.panel, args.run_id, args.output, recipe, args.format, args.saved
    )
    print(run.metrics["test"])


def train_stations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit one model per station, and report on the panel's last week."""
    panel = _load_panel(spark, args)
    recipe = station_forecasts.STATION_RECIPES[args.recipe]
    print(
        station_forecasts.forecast_stations(
            panel, recipe, f"{args.output}/{args.run_id}"
        ).metrics["test"]
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a whole panel with a saved model."""
    training.score_panel(args.model, _load_panel(spark, args), args.output)


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a whole panel, forecast the hours after it, and list the stations that will need bikes."""
    panel = _load_panel(spark, args)
    training.train_and_forecast_ahead(
        panel, training.BOOSTED_TREES, args.output, args.hours
    )


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the training runs in a folder by their test errors."""
    compare_runs(read_metric_files(spark, args.runs), args.output).orderBy(
        "family", "family_rank"
    ).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described by its function."""
    parser = argparse.ArgumentParser(
        prog="docktide",
        description="Station-hour demand panels and forecasts on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *required: str, has_panel: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        options.add_argument("--output", required=True, help="folder for the results")
        if has_panel:
            options.add_argument(
                "--format",
                choices=PANEL_FORMATS,
                default="parquet",
                help="how the panel is stored",
            )
        return options

    build = command(weather_panel, "trips", "weather")
    build.add_argument("--years", type=int, nargs="+", default=DEFAULT_YEARS)
    command(demand_panel, "archives")
    command(validate, "panel")
    pooled = command(train, "panel", "run-id")
    pooled.add_argument(
        "--recipe", choices=training.TRAINING_CONFIGS, default="weather-trees"
    )
    pooled.add_argument(
        "--saved",
        action="store_true",
        help="load the run's saved model instead of training",
    )
    per_station = command(train_stations, "panel", "run-id")
    per_station.add_argument(
        "--recipe", choices=station_forecasts.STATION_RECIPES, default="every-station"
    )
    command(score, "model", "panel")
    command(forecast, "panel").add_argument("--hours", type=int, default=3)
    command(compare, "runs", has_panel=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("docktide").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _load_panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_panel(spark, args.panel, panel_format=args.format)
