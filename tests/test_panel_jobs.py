from pathlib import Path

import pandas as pd
import pytest
from docktide.queries.panels import demand_panel_from_archives
from tests.helpers import read_json, collect_sorted_rows


def read_csv_dir(folder):
    return pd.concat(
        pd.read_csv(file, keep_default_na=False)
        for file in sorted(Path(folder).glob("*.csv"))
    )


def read_single_report(folder):
    (report_path,) = Path(folder).rglob("*.json")
    return read_json(report_path)


def test_sample_archive_panel_net_demand_sums_to_zero_per_hour(spark, data_dir):
    panel_df = demand_panel_from_archives(spark, data_dir)
    hourly_totals_df = panel_df.groupBy("datetime_hour").agg(
        {"net_demand": "sum", "*": "count"}
    )
    ((total_net_demand, station_count),) = collect_sorted_rows(
        hourly_totals_df.select("sum(net_demand)", "count(1)").distinct()
    )
    assert total_net_demand == 0 and station_count > 1
