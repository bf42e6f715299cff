"""Tests that landing files are ingested regardless of name, age or path. All file contents are synthetic."""

import datetime as dt
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridcrest import plans
from gridcrest.operators.classifier import BoostingSettings
from gridcrest.session import checkpoint
from gridcrest.sources.file_scan import scan_files
from gridcrest.sources.tables import Table
from gridcrest.streaming.watched_folder import WatchedFolder
from tests.samples import (
    MORNING_TS,
    date_range,
    make_demand_csv,
    make_forecast_xml_block,
    make_forecast_xml,
    make_weather_csv,
    make_weather_csv_line,
    make_weather_sample,
)

YEARS = range(2023, 2026)
SECONDS_PER_YEAR = 365 * 86_400


def write_landing_files(folder: Path, files: dict[str, str], age: int = 0) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (path.stat().st_mtime - age,) * 2)
    return str(folder)


def make_single_row_csv(demand: int, year: int = 2025) -> str:
    return make_demand_csv([f"{year}-01-01,1,0,{demand}"])


def collect_statuses(df, key: str, *columns: str) -> dict:
    return {row[key]: tuple(row[name] for name in columns) for row in df.collect()}


@pytest.mark.parametrize(
    "through_view", [False, True], ids=["local", "a file system that only Hadoop knows"]
)
def test_scan_files_uses_native_reader_for_any_file_name(
    spark, tmp_path, capsys, through_view
):
    names = [
        "a+b %41.csv",
        "_b é.csv",
        ".c",
        "d._COPYING_",
        "_late/.x/y.gz",
        "_k=1/z[1]",
        "e/f/_{g}*",
        "_metadata",
    ]
    files = {**{name: name for name in names}, "empty": "", "_empty": ""}
    folder = write_landing_files(tmp_path / "in [1]", files)
    if through_view:
        spark.conf.set("fs.viewfs.mounttable.landing.link./data", tmp_path.as_uri())
        folder = "viewfs://landing/data/in [1]"
    files_df = scan_files(spark, folder)
    files_df.explain()
    assert (
        "Python" not in (plan := capsys.readouterr().out)
        and plan.count("FileScan binaryFile") == 2
    )
    assert sorted(
        (row.path, row.content.decode()) for row in files_df.collect()
    ) == sorted((f"/{name}", content) for name, content in files.items())


def test_scan_files_tolerates_hidden_file_renamed_during_load(spark, tmp_path):
    files_df = scan_files(
        spark, write_landing_files(tmp_path, {"a._COPYING_": "half", "_b": "whole"})
    )
    (tmp_path / "a._COPYING_").rename(tmp_path / "a")
    assert {row.path: row.content.decode() for row in files_df.collect()} == {
        "/a._COPYING_": "",
        "/_b": "whole",
    }


def test_file_jobs_return_empty_results_without_input_files(spark, make_tables):
    for job in (
        plans.account_history_files,
        plans.load_files_by_header,
        plans.load_demand_files,
    ):
        assert job(spark, make_tables()).isEmpty()


def test_watched_folder_loads_old_hidden_and_rewritten_files_exactly_once(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"

    def reconcile():
        watcher = WatchedFolder(
            spark, str(landing_dir), str(tmp_path / "job"), owner_id=17
        )
        report = sorted(
            (row.path, row.status, row.is_present)
            for row in watcher.reconcile().collect()
        )
        return report, sorted(
            row.demand for row in watcher.result().filter("series_id = 17").collect()
        )

    write_landing_files(
        landing_dir,
        {
            "a": make_single_row_csv(1),
            "_b": make_single_row_csv(2),
            "c._COPYING_": make_single_row_csv(3),
        },
        age=60,
    )
    assert reconcile() == (
        [
            ("/_b", "waiting", True),
            ("/a", "streamed", True),
            ("/c._COPYING_", "waiting", True),
        ],
        [1],
    )

    (landing_dir / "c._COPYING_").rename(landing_dir / "c")
    write_landing_files(
        landing_dir, {"old": make_single_row_csv(4)}, age=SECONDS_PER_YEAR
    )
    write_landing_files(landing_dir, {"a": make_single_row_csv(5)})
    report, demands = reconcile()
    assert demands == [1, 2, 3, 4]
    assert report[:3] == [
        ("/_b", "swept", True),
        ("/a", "streamed", False),
        ("/a", "waiting", True),
    ]
    assert report[3:] == [("/c", "streamed", True), ("/old", "streamed", True)]
    assert reconcile()[1] == [1, 2, 3, 4, 5]


def test_completed_download_replaces_ingested_partial_download(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    full_csv = make_demand_csv(["2025-01-01,1,0,371", "2025-01-01,2,0,372"])
    download_dir = landing_dir / "fetched_at=2025-07-15T09_00_00"

    def reconcile():
        watcher = WatchedFolder(
            spark, str(landing_dir), str(tmp_path / "job"), owner_id=17
        )
        report = sorted(
            (Path(row.path).name, row.status, row.is_present)
            for row in watcher.reconcile().collect()
        )
        return report, sorted(row.demand for row in watcher.result().collect())

    write_landing_files(
        download_dir,
        {
            "a": full_csv[: full_csv.index("371") + 1],
            "b": "",
            "c": make_single_row_csv(5),
        },
        age=60,
    )
    assert reconcile()[1] == [3, 5]
    write_landing_files(download_dir, {"a": full_csv, "b": make_single_row_csv(4)})
    assert reconcile()[1] == [3, 5]
    report, demands = reconcile()
    assert demands == [4, 5, 371, 372]
    assert report == [
        ("a", "replaced", False),
        ("a", "swept", True),
        ("b", "swept", True),
        ("c", "streamed", True),
    ]


def test_flat_folder_run_processes_single_region_end_to_end(spark, tmp_path):
    days = date_range("2025-03-01", 120)
    demand_csv = make_demand_csv(
        f"{day},17,0,{900 if i % 24 == 0 else 100}" for i, day in enumerate(days)
    )
    forecast_xml = make_forecast_xml(
        make_forecast_xml_block(day, [(17, mw)])
        for day, mw in (("2025-07-15", 100), ("2025-07-16", 950))
    )
    files = {
        "demand_files/_Demand.csv": demand_csv,
        "demand_files/Demand (1).csv": make_single_row_csv(1, 2019),
        "demand_files/elsewhere/Demand.csv": demand_csv,
        "weather_files/hourly.csv": make_weather_csv(
            [make_weather_csv_line("2025-03-01 17:00", "5")] * 2
        ),
        "weather_files/hourly.tmp": "",
        "forecast_documents/forecast.xml": forecast_xml,
        "weather_responses/reply.json": json.dumps(
            {"list": [make_weather_sample(MORNING_TS)]}
        ),
    }
    data_dir = write_landing_files(tmp_path / "in", files, age=SECONDS_PER_YEAR)
    pq.write_table(
        pa.table({"station_id": [5]}), f"{data_dir}/weather_stations.parquet"
    )
    options = {
        "settings": BoostingSettings(trees=5),
        "series_id": 17,
        "station_id": 5,
        "catalog_table": "north",
    }
    plans.flat_folder_run(
        spark, data_dir, str(tmp_path / "out"), demand_header="Area Demand", **options
    )

    outlook = {row.delivery_date: row for row in spark.table("north").collect()}
    assert {tuple(row)[2:10] for row in outlook.values()} == {
        (2, 1, 1, 120, 2, 5, 115, True)
    } and len(outlook) == 6
    assert [outlook[dt.date(2025, 7, day)].prediction for day in (15, 16)] == [0, 1]
    reasons_by_file = collect_statuses(
        Table(spark, str(tmp_path / "out" / "demand_account")).read(),
        "file_name",
        "reason",
    )
    assert (
        reasons_by_file["elsewhere/Demand.csv"] == ("unknown_series",)
        and len(reasons_by_file) == 3
    )
