"""Tests for publishing the raw export, the report set and per-league workbooks."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS, Settings, Timeframe
from rollcall.jobs.league_workbooks import publish_workbooks
from rollcall.plans import publishing
from rollcall.plans.common import TIMEFRAMES_SQL
from rollcall.plans.ingestion import archives_to_report_set
from rollcall.reports.report_set import build_report_set
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_tables
from tests.support.brute_force import build_loaded_tables
from tests.support.compare import (
    collect_arrow_rows,
    assert_matches_sql,
    collect_sorted_rows,
)
from tests.support.events import recorded
from tests.support.stops import stopped
from tests.support.tables import run_sql, write_tables

TIMEFRAME_LABELS = [timeframe.label for timeframe in DEFAULTS.timeframes]
INPUT_TABLES = ["game_ledger", "leagues", "venue_lists", "member_profiles"]
CUTOFF_DATE = date(2018, 3, 1)

EXPORT_SQL, *OTHER_SQL = publishing.REPORT_SQL_BY_NAME.values()
SHEET_SQL = [
    f"SELECT * EXCLUDE (timeframe) FROM ({EXPORT_SQL}) WHERE timeframe = '{label}'"
    for label in TIMEFRAME_LABELS
] + OTHER_SQL


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_export_writes_plain_csv_and_replaces_previous_export(
    spark, odd, output, tmp_path
):
    row = (1, date(2018, 9, 6), None, True, ' Bo "B", Jr', False, None, "Ann")
    publishing.raw_export(spark, odd, output)
    publishing.raw_export(
        spark, write_tables(tmp_path / "new", game_ledger=[row]), output
    )

    (export_dir,) = get_latest_release(spark, output).paths("raw_export")
    files = sorted(to_local_path(export_dir).glob("*/*.csv"))
    assert [file.parent.name for file in files] == [
        "timeframe=All Data",
        "timeframe=Previous Year",
    ]
    for file in files:
        assert list(csv.reader(file.read_text().splitlines())) == [
            [
                "league_id",
                "game_date",
                "venue",
                "game_on",
                "player",
                "attend",
                "eat",
                "winner",
            ],
            ["1", "09/06/2018", "", "Yes", ' Bo "B", Jr', "No", "", "Ann"],
        ]


def test_export_avoids_sort_and_shuffle_regardless_of_session_conf(
    spark, odd, tmp_path, configure
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure(conf_key, "0")
    with recorded(spark, tmp_path) as events:
        export_df = publishing.raw_export(spark, odd)
    assert events.peak_memory == events.shuffled_rows == 0
    assert spark.conf.get(conf_key) == "0"
    assert_matches_sql(export_df, odd, EXPORT_SQL)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_every_published_report_matches_reference_sql(
    spark, odd, empty, output, file_format
):
    publishing.report_set_write(spark, odd, output, file_format=file_format)
    with stopped():
        publishing.report_set_write(spark, empty, output, file_format=file_format)

    release = get_latest_release(spark, output)
    for name, sql in publishing.REPORT_SQL_BY_NAME.items():
        assert_matches_sql(release.read(name), odd, sql)
        assert any(to_local_path(release.paths(name)[0]).rglob(f"*.{file_format}"))


def test_report_files_are_in_display_order(spark, odd, output):
    publishing.report_set_write(spark, odd, output, file_format="csv")
    (csv_path,) = to_local_path(
        get_latest_release(spark, output).paths("win_rate")[0]
    ).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        sort_keys = [
            (
                int(row["league_id"]),
                TIMEFRAME_LABELS.index(row["timeframe"]),
                int(row["place"]),
            )
            for row in csv.DictReader(csv_file)
        ]
    assert sort_keys == sorted(sort_keys)


def to_cell(value):
    if value in (None, ""):
        return None
    cell_type = (
        "date"
        if isinstance(value, date)
        else "text" if isinstance(value, str) else "number"
    )
    return cell_type, str(value)


def read_sheet_rows(sheet):
    """Return a sheet's header and rows, skipping any leading note and decoding XLSX escapes."""
    max_row, max_col = (max(indices) for indices in zip(*sheet))
    cells = {
        address: (
            cell_type,
            re.sub("_x([0-9A-F]{4})_", lambda m: chr(int(m[1], 16)), value),
        )
        for address, (cell_type, value) in sheet.items()
    }
    header_row = 1 if (1, max_col) in cells else 2
    rows = [
        [cells.get((r, c)) for c in range(1, max_col + 1)]
        for r in range(header_row, max_row + 1)
    ]
    return [value for _, value in rows[0]], rows[1:]


def test_workbook_row_counts_match_reports(spark, tables):
    manifest_df = publishing.league_workbook_publish(spark, tables)
    expected_counts = [
        (n, len(run_sql(tables, sql))) for n, sql in enumerate(SHEET_SQL, start=1)
    ]
    actual_counts = dict(
        collect_sorted_rows(manifest_df.groupBy("sheet_no").sum("row_count"))
    )
    assert [(n, actual_counts.pop(n, 0)) for n, _ in expected_counts] == expected_counts
    assert not actual_counts


def test_workbook_is_not_split_when_each_sheet_is_within_row_limit(
    spark, tmp_path, output
):
    # Combined, the three export sheets hold twice the per-sheet row limit.
    game_dates = [date(2018, 9, 6), date(2018, 9, 13)]
    rows = [
        (1, game_date, None, False, f"Player {n}")
        for game_date in game_dates
        for n in range(10)
    ]
    tables = write_tables(tmp_path, game_ledger=rows)
    reports = build_report_set(*read_tables(spark, tables, *INPUT_TABLES))
    manifest_df = publish_workbooks(reports, output, rows_per_tab=20).read("workbooks")
    assert set(collect_sorted_rows(manifest_df, "file_name", "parts")) == {
        ("001/league_1.xlsx", 1)
    }


def test_league_with_100k_rows_is_written_to_single_workbook(spark, stored):
    tables = str(Path(stored).with_name("sf0.1"))
    top_league_sql = (
        "SELECT league_id, count(*) FROM game_ledger GROUP BY 1 ORDER BY 2 DESC LIMIT 1"
    )
    ((league_id, row_count),) = collect_arrow_rows(run_sql(tables, top_league_sql))
    manifest_df = publishing.league_workbook_publish(spark, tables)
    all_data_df = manifest_df.filter(f"league_id = {league_id} AND sheet_no = 3")
    assert collect_sorted_rows(all_data_df, "parts", "row_count") == [(1, row_count)]


@pytest.mark.parametrize(
    "settings",
    [
        Settings(season_start=date(2017, 9, 1)),
        Settings(
            custom_timeframes=(
                Timeframe("Early", end=CUTOFF_DATE),
                Timeframe("Late", CUTOFF_DATE),
            )
        ),
    ],
    ids=["another season start", "custom timeframes"],
)
def test_every_job_uses_configured_timeframes(spark, stored, tmp_path, settings):
    custom_timeframes_sql = " UNION ALL ".join(
        f"""SELECT '{timeframe.label}' AS timeframe, DATE '{timeframe.start or "-infinity"}' AS opens,
                   DATE '{timeframe.end or "infinity"}' AS closes"""
        for timeframe in settings.timeframes
    )
    reference_sql = {
        n: sql.replace(TIMEFRAMES_SQL, custom_timeframes_sql)
        for n, sql in publishing.REPORT_SQL_BY_NAME.items()
    }
    loaded_tables = build_loaded_tables(stored, tmp_path / "loaded")
    for job, tables in [
        (publishing.report_set_write, stored),
        (archives_to_report_set, loaded_tables),
    ]:
        job(spark, stored, str(tmp_path / "reports"), settings)
        release = get_latest_release(spark, str(tmp_path / "reports"))
        for name, sql in reference_sql.items():
            assert_matches_sql(release.read(name), tables, sql)

    manifest_df = publishing.league_workbook_publish(spark, stored, settings=settings)
    report_no = F.greatest(
        F.col("sheet_no") - len(settings.timeframes), F.lit(0)
    ).alias("report_no")
    counts_df = (
        manifest_df.filter("row_count > 0")
        .groupBy(report_no, "league_id")
        .sum("row_count")
    )
    count_queries = (
        f"SELECT {n}, league_id, count(*) FROM ({sql}) GROUP BY 2"
        for n, sql in enumerate(reference_sql.values())
    )
    assert collect_sorted_rows(counts_df) == collect_arrow_rows(
        run_sql(stored, " UNION ALL ".join(count_queries))
    )
