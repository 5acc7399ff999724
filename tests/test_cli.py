"""Tests for the CLI, settings and manually maintained tables."""

from datetime import date
from pathlib import Path

import pytest

from rollcall import Settings, Timeframe
from rollcall.cli import main
from rollcall.plans.catalog import named_queries
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_table
from tests.support.brute_force import read_worksheets
from tests.support.compare import collect_sorted_rows
from tests.support.workbooks import build_weekly_workbook, build_zip

MANUAL_TABLE_CSVS = {
    "venue_lists": "league_id,list_name,venue\n1,allowed,Ann\n",
    "name_aliases": 'alias_id,league_id,old_name,new_name\n1,1,Bob,"Bo, Jr"\n',
    "leagues": "league_id,league_name,first_anchor,second_anchor,featured_venue\n1,Club,Ann,,Ann\n",
    "member_profiles": (
        "member_id,league_id,player,car,horsepower,distance_miles,divorce_count,home_area\n"
    ),
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("rollcall.cli.cluster_session", lambda: spark)


def test_builds_league_workbook_from_zip_files(spark, tmp_path, output, capsys):
    for name, csv_text in MANUAL_TABLE_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
    friday_workbook = build_weekly_workbook(
        "Ann", date(2024, 9, 6), "Yes", "Bob", [("Bob", "Yes", "No")]
    )
    (tmp_path / "autumn.zip").write_bytes(build_zip([("week.xlsx", friday_workbook)]))

    path_args = [
        "--tables",
        str(tmp_path),
        "--zip-folder",
        str(tmp_path),
        "--output",
        output,
    ]
    options = (
        "--season-start 2025-09-01 --weekday friday --hours-per-game 28 --format csv"
    )
    main(["archives_to_report_set", *path_args, *options.split(), "--workbooks"])

    stdout = capsys.readouterr().out
    release = get_latest_release(spark, output)
    assert "row_count" in stdout
    for listing in (stdout, Path(output, "CURRENT.txt").read_text()):
        assert f"time_played\t{release.paths('time_played')[0]}\n" in listing
        assert f"xlsx\t{release.folder('xlsx')}\n" in listing
    assert collect_sorted_rows(
        release.read("time_played"), "timeframe", "player", "time_played"
    ) == [
        ("All Data", "Bo, Jr", "1 days and 4 hours"),
        ("Previous Year", "Bo, Jr", "1 days and 4 hours"),
    ]
    assert set(collect_sorted_rows(release.read("workbooks"), "file_name")) == {
        ("001/league_1.xlsx",)
    }


def test_delivery_overwrites_workbook_only_when_input_is_valid(
    tmp_path, output, capsys
):
    for name, csv_text in MANUAL_TABLE_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
    workbook_path = Path(output, "1", "output.xlsx")
    status_path = Path(output, "1", "status.txt")

    def run_delivery(*roster):
        weekly_workbook = build_weekly_workbook(
            "Ann", date(2024, 9, 5), "Yes", "Ann", roster
        )
        (tmp_path / "autumn.zip").write_bytes(
            build_zip([("week.xlsx", weekly_workbook)])
        )
        main(
            [
                "league_delivery",
                "--tables",
                str(tmp_path),
                "--zip-folder",
                str(tmp_path),
                "--output",
                output,
            ]
        )

    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_text("an earlier one")
    run_delivery(("Ann", "Yes", "No"), ("Bob", "Yes", None))
    published_bytes = workbook_path.read_bytes()
    worksheets = read_worksheets(published_bytes)
    assert (
        worksheets["Exposure to First Anchor"][1, 1][1]
        == "Exposure counts 3 for every night played together with Ann"
    )
    assert (
        worksheets["Exposure to Featured Venue"][1, 1][1]
        == "Exposure counts 2 for every game played at Ann"
    )
    assert worksheets["Exposure to Second Anchor"][1, 1][1] == "Timeframe"
    assert status_path.read_text() == "published\nroster lines loaded: 2\n"
    assert f"{output}/<league_id>/" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="No league"):
        run_delivery(("Ann", "Maybe", "No"))
    reason = "week.xlsx, row 4: attend must be Yes, No or blank: found 'Maybe'"
    assert f"league 1: {reason}" in capsys.readouterr().out
    assert status_path.read_text() == f"rejected\n{reason}\n"
    assert workbook_path.read_bytes() == published_bytes


def test_output_option_publishes_query_result(spark, odd, output):
    main(["check_eat", "--tables", odd, "--output", output])
    published_df = get_latest_release(spark, output).read("check_eat")
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        named_queries()["check_eat"](spark, odd)
    )


def test_rejects_option_unsupported_by_query(odd, capsys):
    with pytest.raises(SystemExit):
        main(["check_eat", "--tables", odd, "--workbooks"])
    assert "check_eat does not take --workbooks" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(named_queries()) <= set(capsys.readouterr().out.split())


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="leagues.parquet"):
        read_table(spark, str(tmp_path), "leagues")


def test_previous_year_starts_on_feb_28_for_leap_day_season_start():
    assert Settings(season_start=date(2020, 2, 29)).previous_year.start == date(
        2019, 2, 28
    )


@pytest.mark.parametrize(
    "values",
    [{"weekday": 7}, {"custom_timeframes": (Timeframe("Twin"), Timeframe("Twin"))}],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)
