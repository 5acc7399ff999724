"""Tests for the upload status reported to each league."""

from collections import Counter
from datetime import date
from pathlib import Path

from rollcall.plans.ingestion import league_delivery
from tests.support import brute_force
from tests.support.compare import collect_sorted_rows
from tests.support.tables import read_table_dicts, write_tables
from tests.support.workbooks import build_weekly_workbook, build_zip


def sheet(*roster, game_on="No"):
    return build_weekly_workbook(None, date(2018, 9, 13), game_on, None, roster)


def test_writes_status_for_all_leagues_and_workbooks_for_published_leagues(
    spark, tables, output
):
    expected_violations, ledger_rows, rejected_leagues = brute_force.load_archives(
        tables
    )
    expected_counts = Counter(row[0] for row in ledger_rows)
    league_ids = sorted(
        {archive["league_id"] for archive in read_table_dicts(tables, "zip_archives")}
    )

    outcomes = collect_sorted_rows(league_delivery(spark, tables, output))

    assert [row[0] for row in outcomes] == league_ids
    for league_id, status, row_count, archive_id, *violation, message in outcomes:
        assert status == (
            "rejected"
            if league_id in rejected_leagues
            else "published" if row_count else "empty"
        )
        assert row_count == expected_counts[league_id]
        assert (message is not None) == (league_id in rejected_leagues)
        assert (archive_id, league_id, *violation) in expected_violations or violation[
            2
        ] in (None, "duplicate")
        assert (
            Path(output, str(league_id), "status.txt")
            .read_bytes()
            .startswith(status.encode())
        )
        assert Path(output, str(league_id), "output.xlsx").exists() == (
            status == "published"
        )


def test_first_violation_is_selected_by_member_name_with_duplicates_last(
    spark, tmp_path
):
    invalid_workbook = sheet(("Ann", "Maybe", "Later"))
    archives = [
        (1, 1, "a.zip", build_zip([("a.xlsx", invalid_workbook)])),
        (3, 1, "b.zip", b""),
        (2, 1, "z.zip", b"cut off"),
        (
            4,
            2,
            "a.zip",
            build_zip(
                [("b.xlsx", sheet(game_on="no")), ("A.xlsx", sheet(["Bo"], ["Bo"]))]
            ),
        ),
        (
            5,
            2,
            "b.zip",
            build_zip([("a.xlsx", invalid_workbook), ("a.xlsx", b"broken")]),
        ),
        (
            6,
            3,
            "a.zip",
            build_zip([("b.xlsx", sheet([" Bob"])), ("a.xlsx", sheet(["Cy"], ["Bo"]))]),
        ),
        (7, 4, "a.zip", build_zip([("notes.txt", ""), ("a.xlsx", sheet())])),
    ]
    tables = write_tables(
        tmp_path,
        zip_archives=[(*archive[:3], None, archive[3]) for archive in archives],
        name_aliases=[(1, 3, "Bob", "Bo")],
    )
    assert collect_sorted_rows(league_delivery(spark, tables).drop("message")) == [
        (1, "rejected", 0, 2, None, 0, "archive", None),
        (2, "rejected", 0, 5, "a.xlsx", 4, "attend", "Maybe"),
        (3, "rejected", 0, 6, "b.xlsx", 4, "duplicate", "Bo"),
        (4, "empty", 0, None, None, None, None, None),
    ]
