"""Data quality checks for panels pending validation."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import quality
from docktide.operators.keys import duplicate_key_report
from docktide.plans.validation import validate_panels, validate_saved_panel
from docktide.queries.panels import profile_panel_build
from docktide.schemas import STATION_HOUR_KEY
from docktide.sources.tables import read_table, table_path
from docktide.storage import new_scratch_path


def panel_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each panel's missing columns and the nulls in each required column."""
    return quality.column_check(read_table(spark, data_dir, "panel_drafts"))


def panel_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate station-hour keys in each panel."""
    return duplicate_key_report(
        read_table(spark, data_dir, "panel_drafts"), STATION_HOUR_KEY, by=["dataset"]
    )


def panel_continuity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly series, where row-based lags would reference the wrong hour."""
    return quality.continuity_gaps(read_table(spark, data_dir, "panel_drafts"))


def panel_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each panel's stored lags and rolling mean are inconsistent with its target."""
    return quality.lag_audit(read_table(spark, data_dir, "panel_drafts"))


def panel_leakage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag panels with target leakage, where the target repeats the previous day's value."""
    return quality.leakage_gate(read_table(spark, data_dir, "panel_drafts"))


def panel_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each panel's calendar encodings, weekend flags and calendar value ranges."""
    return quality.calendar_audit(read_table(spark, data_dir, "panel_drafts"))


def panel_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each panel's validation report, and return its 14 check results and overall status."""
    return validate_panels(
        read_table(spark, data_dir, "panel_drafts"),
        output_dir or new_scratch_path(spark),
    )


def stored_panel_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the validation checks on the stored training panel and write its report."""
    return validate_saved_panel(
        spark,
        table_path(data_dir, "station_hours"),
        output_dir or new_scratch_path(spark),
    )


def profile_panel_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the leakage check on the profile panel built from the trips, as a positive control for the check."""
    return quality.leakage_gate(
        quality.as_dataset(profile_panel_build(spark, data_dir, output_dir), "profile")
    )
