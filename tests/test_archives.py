"""Tests for archive extraction and the jobs that load archives into the ledger and reports."""

import hashlib
import io
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from rollcall import Settings
from rollcall.jobs.extraction import extract_members
from rollcall.plans import ingestion
from rollcall.plans.audits import MISSING_WEEKS_SQL
from rollcall.plans.publishing import REPORT_SQL_BY_NAME
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.archives import expand_archives
from rollcall.sources.folders import read_archive_folder
from rollcall.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.odd_tables import NAMES
from tests.support.tables import create_dataframe, read_table_dicts, write_tables
from tests.support.workbooks import build_weekly_workbook, build_zip

GAME_DATE = date(2018, 9, 13)


def week(week_offset, *players):
    game_date = GAME_DATE + timedelta(weeks=week_offset)
    roster = [(player, "Yes", None) for player in players]
    return f"{game_date}.xlsx", build_weekly_workbook(
        None, game_date, "Yes", players[0], roster
    )


def run_expand_archives(spark, content, **options):
    archives_df = create_dataframe(
        spark, "zip_archives", [(1, 1, "a.zip", None, content)]
    )
    return expand_archives(archives_df, **options)


def test_extracts_members_and_quarantines_unreadable_archives(spark, tables, output):
    members, unreadable_keys = [], []
    for archive in read_table_dicts(tables, "zip_archives"):
        archive_key = archive["archive_id"], archive["league_id"]
        files = brute_force.read_archive_members(archive["file_bytes"])
        unreadable_keys += [archive_key] if files is None else []
        members += [(*archive_key, name, content) for name, content in files or []]

    result_df = ingestion.archive_expand(spark, tables, output)

    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[3]).hexdigest()) for row in members
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    release = get_latest_release(spark, output)
    assert collect_sorted_rows(release.read("members"), "file_bytes") == sort_rows(
        row[3:] for row in members
    )
    assert collect_sorted_rows(
        release.read("quarantine"), "archive_id", "league_id"
    ) == sort_rows(unreadable_keys)


def test_reports_duplicate_workbooks(spark, tables):
    copies_by_key = defaultdict(list)
    for archive in read_table_dicts(tables, "zip_archives"):
        for name, content in brute_force.read_weekly_workbooks(archive["file_bytes"]):
            copies_by_key[archive["league_id"], name].append(
                (archive["archive_id"], content)
            )
    expected = [
        (*key, len(copies), *(len(set(values)) for values in zip(*copies)))
        for key, copies in copies_by_key.items()
        if len(copies) > 1
    ]
    assert collect_sorted_rows(
        ingestion.duplicate_workbooks(spark, tables)
    ) == sort_rows(expected)


def test_truncated_archive_is_not_read_as_its_trailing_workbook(spark):
    zip_bytes = build_zip([week(0, "Ann")], zipfile.ZIP_STORED)
    truncated_bytes = zip_bytes[: zip_bytes.rindex(b"PK\x01\x02")]
    (row,) = run_expand_archives(spark, truncated_bytes).collect()
    assert row.member_name is None
    assert "cut off" in row.error


def test_corrupt_member_is_reported_without_affecting_other_members(spark):
    # The corruption is synthetic.
    zip_bytes = build_zip(
        [("a.txt", "first"), ("b.txt", "second"), ("c.txt", "")], zipfile.ZIP_STORED
    )
    first, second, third = run_expand_archives(
        spark, zip_bytes.replace(b"second", b"sec0nd")
    ).collect()
    assert (first.file_bytes, second.file_bytes, third.file_bytes) == (
        b"first",
        None,
        b"",
    )
    assert second.member_name == "b.txt"
    assert "CRC" in second.error


def test_oversized_member_is_stored_in_chunks(spark, output):
    large_content = bytes(range(250))
    archives_df = create_dataframe(
        spark,
        "zip_archives",
        [(1, 1, "a.zip", None, build_zip([("big", large_content), ("b", "x")]))],
    )
    release = extract_members(archives_df, output, chunk_bytes=100)
    assert collect_sorted_rows(
        release.read("members"), "member_name", "size_bytes", "sha256", "file_bytes"
    ) == [
        ("b", 1, hashlib.sha256(b"x").hexdigest(), b"x"),
        ("big", 250, hashlib.sha256(large_content).hexdigest(), None),
    ]
    assert collect_sorted_rows(release.read("chunks")) == [
        (1, 1, n + 1, large_content[100 * n :][:100]) for n in range(3)
    ]


def test_member_over_one_gigabyte_is_listed_and_its_league_still_loads(spark, tmp_path):
    zip_buffer = io.BytesIO(build_zip([week(0, "Ann")]))
    with zipfile.ZipFile(
        zip_buffer, "a", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        with archive.open("film.raw", "w") as large_member:
            for _ in range(1025):
                large_member.write(bytes(2**20))
    tables = write_tables(
        tmp_path, zip_archives=[(1, 1, "a.zip", None, zip_buffer.getvalue())]
    )
    assert collect_sorted_rows(
        ingestion.archives_to_ledger(spark, tables), "player"
    ) == [("Ann",)]
    sizes = dict(
        collect_sorted_rows(
            ingestion.archive_expand(spark, tables), "member_name", "size_bytes"
        )
    )
    assert sizes == {
        "2018-09-13.xlsx": len(week(0, "Ann")[1]),
        "film.raw": 1025 * 2**20,
    }


def test_validation_reports_all_violations(spark, tables):
    expected_violations, _, _ = brute_force.load_archives(tables)
    assert collect_sorted_rows(
        ingestion.archive_validation(spark, tables)
    ) == sort_rows(expected_violations)


def test_ledger_contains_only_valid_leagues(spark, tables, output, tmp_path):
    _, expected_rows, rejected_leagues = brute_force.load_archives(tables)

    assert collect_sorted_rows(
        ingestion.archives_to_ledger(spark, tables, output)
    ) == sort_rows(expected_rows)

    release = get_latest_release(spark, output)
    assert collect_sorted_rows(
        release.read("rejected_leagues"), "league_id"
    ) == sort_rows(zip(rejected_leagues))
    reference_tables = write_tables(tmp_path / "loaded", game_ledger=expected_rows)
    assert_matches_sql(
        release.read("missing_weeks"), reference_tables, MISSING_WEEKS_SQL
    )


def test_ledger_round_trips_through_workbooks(spark, tmp_path):
    replies = list(product([True, False, None], repeat=2))
    cell_text = {True: "Yes", False: "No", None: None}
    expected_rows, members = [], []
    for week_offset, venue in enumerate([None, *NAMES]):
        game_date, winner = GAME_DATE + timedelta(weeks=week_offset), (
            venue if week_offset % 3 else None
        )
        player_rows = [
            (name, *replies[(week_offset + n) % len(replies)])
            for n, name in enumerate(NAMES)
        ]
        expected_rows += [
            (1, game_date, venue, winner is not None, *row, winner)
            for row in player_rows
        ]
        roster = [
            (name, cell_text[attend], cell_text[eat])
            for name, attend, eat in player_rows
        ]
        workbook = build_weekly_workbook(
            venue, game_date, cell_text[winner is not None], winner, roster
        )
        members.append((f"{week_offset}.xlsx", workbook))
    tables = write_tables(
        tmp_path,
        zip_archives=[
            (n, 1, "weeks.zip", None, build_zip(members[n::3])) for n in range(3)
        ],
        venue_lists=[(1, "allowed", name) for name in NAMES],
    )
    assert collect_sorted_rows(
        ingestion.archives_to_ledger(spark, tables)
    ) == sort_rows(expected_rows)


def test_end_to_end_run_publishes_all_reports_for_valid_leagues(
    spark, tables, output, tmp_path
):
    reference_tables = brute_force.build_loaded_tables(tables, tmp_path / "loaded")

    manifest_df = ingestion.archives_to_report_set(spark, tables, output)

    release = get_latest_release(spark, output)
    row_counts = Counter()
    for name, sql in REPORT_SQL_BY_NAME.items():
        assert_matches_sql(release.read(name), reference_tables, sql)
        row_counts.update(
            (league_id, name)
            for (league_id,) in collect_sorted_rows(release.read(name), "league_id")
        )
    assert collect_sorted_rows(manifest_df) == sort_rows(
        (*key, n) for key, n in row_counts.items()
    )


@pytest.fixture
def zip_folder(tmp_path):
    folder = tmp_path / "2018" / "zip + files"
    files = {
        "flat.zip": build_zip([week(0, "Ann")]),
        "7/autumn é 100%.zip": build_zip([week(0, "Bo"), week(2, "Bo", "Cy")]),
        "league_id=8/good.zip": build_zip([week(0, "Di")]),
        "league_id=8/failed + empty.zip": b"",
        "7/notes.txt": b"",
        "7/_drafts/old.zip": b"",
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def test_folder_reader_infers_league_from_path_and_includes_empty_files(
    spark, zip_folder
):
    archives_df = read_archive_folder(spark, str(zip_folder))
    assert archives_df.dtypes == create_dataframe(spark, "zip_archives", []).dtypes
    assert collect_sorted_rows(archives_df, "league_id", "archive_name") == [
        (1, "flat.zip"),
        (7, "autumn é 100%.zip"),
        (8, "failed + empty.zip"),
        (8, "good.zip"),
    ]


def test_rerun_loads_late_arriving_archive_without_duplicates(
    spark, empty, zip_folder, output
):
    ingestion.archives_to_ledger(spark, empty, output, zip_folder=str(zip_folder))
    first_release = get_latest_release(spark, output)
    assert collect_sorted_rows(first_release.read("missing_weeks")) == [
        (7, GAME_DATE + timedelta(weeks=1))
    ]
    assert collect_sorted_rows(
        first_release.read("rejected_leagues"), "league_id", "message"
    ) == [(8, "failed + empty.zip: the archive is not a complete zip file")]

    (zip_folder / "7" / "late.zip").write_bytes(build_zip([week(1, "Cy")]))
    ledger_df = ingestion.archives_to_ledger(
        spark, empty, output, zip_folder=str(zip_folder)
    )

    assert [row[0] for row in collect_sorted_rows(ledger_df, "player")] == [
        "Ann",
        "Bo",
        "Bo",
        "Cy",
        "Cy",
    ]
    assert get_latest_release(spark, output).read("missing_weeks").isEmpty()


def test_missing_weeks_reject_league_when_configured(spark, empty, zip_folder, output):
    strict_settings = Settings(reject_missing_weeks=True)
    ledger_df = ingestion.archives_to_ledger(
        spark, empty, output, strict_settings, str(zip_folder)
    )
    assert collect_sorted_rows(ledger_df, "league_id") == [(1,)]
    rejected_df = get_latest_release(spark, output).read("rejected_leagues")
    assert collect_sorted_rows(rejected_df, "league_id", "rule") == [
        (7, "missing_week"),
        (8, "archive"),
    ]
