import pandas as pd
import pyarrow.parquet as pq

from docktide import schemas
from docktide.operators.evaluation import line_plot_rows
from docktide.queries.profiles import panel_preview
from tests.builders import make_arrow_table, make_df, scored_rows, make_station_series
from tests.helpers import collect_sorted_rows


def get_preview_demand(spark, folder, demand_by_station):
    panel_pdf = pd.concat(
        [
            make_station_series(*station_demand)
            for station_demand in demand_by_station.items()
        ]
    )
    pq.write_table(
        make_arrow_table(panel_pdf, schemas.WEATHER_PANEL_SCHEMA),
        folder / "station_hours.parquet",
    )
    preview_pdf = panel_preview(spark, str(folder)).toPandas().sort_values("position")
    assert (
        preview_pdf.position == preview_pdf.groupby(["ordering", "side"]).cumcount() + 1
    ).all()
    assert (
        preview_pdf.lag_1h
        == (preview_pdf.net_demand - 1).where(preview_pdf.datetime_hour.dt.hour > 0, 0)
    ).all()
    return preview_pdf.groupby(["ordering", "side"]).net_demand.agg(list).to_dict()


def test_preview_shows_head_and_tail_in_code_point_and_time_order(spark, tmp_path):
    assert get_preview_demand(
        spark,
        tmp_path,
        {"Élan": [30, 31], "alder": [20, 21, 22], "Birch": [10, 11, 12]},
    ) == {
        ("station", "first"): [10, 11, 12, 20, 21],
        ("station", "last"): [20, 21, 22, 30, 31],
        ("time", "first"): [10, 20, 30, 11, 21],
        ("time", "last"): [11, 21, 31, 12, 22],
    }


def test_preview_of_small_panel_shows_all_rows_in_head_and_tail(spark, tmp_path):
    assert (
        list(get_preview_demand(spark, tmp_path, {"A": [1, 2]}).values())
        == [[1, 2]] * 4
    )


def test_line_plot_includes_full_series_for_selected_stations(spark):
    rows = [
        row
        for station in "ABC"
        for row in scored_rows([1.0] * 600, [2.0] * 600, station=station)
    ]
    plot_df = line_plot_rows(
        make_df(spark, rows, schemas.PREDICTIONS_SCHEMA), stations=["A", "C"]
    )
    assert set(collect_sorted_rows(plot_df, "station", "position")) == {
        (name, i + 1) for name in "AC" for i in range(600)
    }
