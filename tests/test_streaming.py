"""Tests for out-of-order data handling and failure recovery in the streaming jobs."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from rollcall.plans import streams
from rollcall.session import CLUSTER_DEFAULTS
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_table
from rollcall.streaming.ledger import track_attendance, track_streaks
from rollcall.streaming.staging import monitor_header_violations, join_headers_to_roster
from rollcall.streaming.uploads import ingest_workbooks, read_uploaded_ledger
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.inbox import FileStreamSource
from tests.support.stops import stopped
from tests.support.tables import create_dataframe, read_table_tuples, write_tables
from tests.support.workbooks import build_weekly_workbook

GAME_DATE = date(2018, 9, 13)
BASE_TIMESTAMP = datetime(2020, 1, 6, 12, tzinfo=UTC)


def read_paired_lines(spark, output):
    return get_latest_release(spark, output).read("lines")


def run_random_batches_with_restarts(source, tables, start_query):
    """Stream a table in three random batches, interrupting the job before and after publishing."""
    rows = read_table_tuples(tables, source.table)
    random.Random(3).shuffle(rows)
    source.deliver(rows[0::3])
    with stopped(after_publishing=True):
        start_query().awaitTermination()
    source.deliver(rows[1::3])
    with stopped():
        start_query().awaitTermination()
    source.deliver(rows[2::3])
    start_query().awaitTermination()


def test_attendance_resumes_after_restart(spark, odd, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "game_ledger")
    run_random_batches_with_restarts(
        source, odd, lambda: track_attendance(source.stream, output)
    )
    standings_df = get_latest_release(spark, output).read("standings")
    assert_matches_sql(standings_df, odd, streams.STREAM_ATTENDANCE_COUNT_SQL)


def test_streaks_resume_after_restart(spark, odd, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "game_ledger")
    run_random_batches_with_restarts(
        source, odd, lambda: track_streaks(source.stream, output)
    )
    streaks_df = get_latest_release(spark, output).read("streaks")
    assert_matches_sql(streaks_df, odd, streams.STREAM_CURRENT_STREAK_SQL)


def test_header_monitor_resumes_after_restart(spark, odd, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "staged_headers")
    venues_df = read_table(spark, odd, "venue_lists")
    run_random_batches_with_restarts(
        source, odd, lambda: monitor_header_violations(source.stream, venues_df, output)
    )
    daily_violations_df = get_latest_release(spark, output).read("daily_faults")
    assert_matches_sql(daily_violations_df, odd, streams.STREAM_HEADER_FAULTS_SQL)


def test_workbook_ingest_resumes_after_restart(spark, odd, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "workbook_files")
    venues_df = read_table(spark, odd, "venue_lists")
    run_random_batches_with_restarts(
        source, odd, lambda: ingest_workbooks(source.stream, venues_df, output)
    )
    expected, invalid_file_ids = brute_force.ingest_uploads(odd)
    release = get_latest_release(spark, output)
    assert collect_sorted_rows(read_uploaded_ledger(release)) == sort_rows(expected)
    violations = collect_sorted_rows(
        release.read("quarantine"), "file_id", "row_no", "rule"
    )
    assert {violation[0] for violation in violations} == invalid_file_ids
    assert len(set(violations)) == len(violations)


def test_workbook_backfill(spark, tables):
    expected, _ = brute_force.ingest_uploads(tables)
    assert collect_sorted_rows(
        streams.stream_workbook_ingest(spark, tables)
    ) == sort_rows(expected)


def test_upload_with_empty_roster_supersedes_older_uploads(spark, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "workbook_files")
    venues_df = create_dataframe(spark, "venue_lists", [])

    def ingest_upload(workbook_id, *players):
        content = build_weekly_workbook(
            None, GAME_DATE, "No", None, [[player] for player in players]
        )
        source.deliver([(workbook_id, 1, "week.xlsx", BASE_TIMESTAMP, content)])
        ingest_workbooks(source.stream, venues_df, output).awaitTermination()
        return collect_sorted_rows(
            read_uploaded_ledger(get_latest_release(spark, output)), "player"
        )

    assert ingest_upload(1, "Ann", "Bo") == [("Ann",), ("Bo",)]
    assert ingest_upload(3) == []
    assert ingest_upload(2, "Cy") == []


def test_late_data_extends_or_breaks_current_streak(spark, output, tmp_path):
    source = FileStreamSource(spark, tmp_path, "game_ledger")

    def ingest_win(week_offset, winner):
        game_date = GAME_DATE + timedelta(weeks=week_offset)
        source.deliver(
            [(1, game_date, None, True, "Ann", True, None, winner, BASE_TIMESTAMP)]
        )
        track_streaks(source.stream, output).awaitTermination()
        return collect_sorted_rows(
            get_latest_release(spark, output).read("streaks"), "winner", "wins"
        )

    assert ingest_win(2, "Ann") == [("Ann", 1)]
    assert ingest_win(0, "Ann") == [("Ann", 2)]
    assert ingest_win(1, "Bo") == [("Ann", 1)]


def test_roster_rows_join_to_header_across_restarts(spark, output, tmp_path):
    headers = FileStreamSource(spark, tmp_path, "staged_headers")
    roster = FileStreamSource(spark, tmp_path, "staged_roster")
    one_day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)

    def build_roster_row(row_no, offset):
        return 1, row_no, "Ann", None, None, BASE_TIMESTAMP + offset

    def run_join():
        join_headers_to_roster(headers.stream, roster.stream, output).awaitTermination()
        return [
            row_no
            for (row_no,) in collect_sorted_rows(
                read_paired_lines(spark, output), "row_no"
            )
        ]

    roster.deliver(
        [build_roster_row(4, -one_day - epsilon), build_roster_row(5, -one_day)]
    )
    assert run_join() == []
    headers.deliver([(1, 1, "week.xlsx", None, None, None, None, BASE_TIMESTAMP)])
    roster.deliver([build_roster_row(5, -one_day)])
    assert run_join() == [5]
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    commits_dir = Path(output) / "checkpoint" / "commits"
    for commit_file in list(
        commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*")
    ):
        commit_file.unlink()
    roster.deliver(
        [build_roster_row(6, one_day), build_roster_row(7, one_day + epsilon)]
    )
    assert run_join() == [5, 6]


def test_stream_join_handles_timestamps_at_or_before_epoch(spark, output, tmp_path):
    headers = FileStreamSource(spark, tmp_path, "staged_headers")
    roster = FileStreamSource(spark, tmp_path, "staged_roster")
    epoch = datetime.fromtimestamp(0, UTC)
    headers.deliver([(1, 1, "week.xlsx", None, None, None, None, epoch)])
    roster.deliver([(1, 4, "Ann", None, None, epoch - timedelta(hours=1))])
    join_headers_to_roster(headers.stream, roster.stream, output).awaitTermination()
    assert collect_sorted_rows(read_paired_lines(spark, output), "player") == [("Ann",)]


def test_stream_join_matches_late_arriving_rows(spark, output, tmp_path):
    headers = FileStreamSource(spark, tmp_path, "staged_headers")
    roster = FileStreamSource(spark, tmp_path, "staged_roster")
    timestamps = {
        1: BASE_TIMESTAMP,
        2: BASE_TIMESTAMP,
        3: BASE_TIMESTAMP + timedelta(weeks=1),
    }
    for header_ids, roster_ids in [([1, 3], [2, 3]), ([], [3]), ([2], [1])]:
        headers.deliver(
            [
                (n, 1, "week.xlsx", None, None, None, None, timestamps[n])
                for n in header_ids
            ]
        )
        roster.deliver(
            [
                (n, 4, "Ann", None, None, timestamps[n] + timedelta(minutes=5))
                for n in roster_ids
            ]
        )
        join_headers_to_roster(headers.stream, roster.stream, output).awaitTermination()
    assert collect_sorted_rows(read_paired_lines(spark, output), "file_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["headers first", "lines first"])
def test_stream_join_handles_either_stream_arriving_first(
    spark, odd, output, tmp_path, step
):
    sources = [
        FileStreamSource(spark, tmp_path, table)
        for table in ("staged_headers", "staged_roster")
    ]
    for source in sources[::step]:
        source.deliver(read_table_tuples(odd, source.table))
        join_headers_to_roster(
            *(side.stream for side in sources), output
        ).awaitTermination()
    joined_df = read_paired_lines(spark, output)
    assert_matches_sql(joined_df, odd, streams.STREAM_HEADER_ROSTER_JOIN_SQL)


def test_query_with_trigger_interval_keeps_running_with_disk_backed_state(
    spark, odd, output, tmp_path, configure
):
    for name, value in CLUSTER_DEFAULTS.items():
        configure(name, value)
    source = FileStreamSource(spark, tmp_path, "game_ledger")
    rows = read_table_tuples(odd, "game_ledger")
    query = track_attendance(source.stream, output, interval="100 milliseconds")
    try:
        for batch in (rows[::2], rows[1::2]):
            source.deliver(batch)
            # The first call can return early if a poll of the source was already in progress.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    standings_df = get_latest_release(spark, output).read("standings")
    assert_matches_sql(standings_df, odd, streams.STREAM_ATTENDANCE_COUNT_SQL)


def test_backfill_resumes_after_interruption_and_is_idempotent(spark, odd, output):
    with stopped(after_publishing=True):
        streams.stream_attendance_count(spark, odd, output)
    for _ in range(2):
        standings_df = streams.stream_attendance_count(spark, odd, output)
        assert_matches_sql(standings_df, odd, streams.STREAM_ATTENDANCE_COUNT_SQL)
    assert get_latest_release(spark, output).marks["batch_id"] == 2


def test_backfill_processes_rows_added_since_previous_run(spark, odd, output, tmp_path):
    rows = read_table_tuples(odd, "game_ledger")
    median_timestamp = sorted(row[-1] for row in rows)[len(rows) // 2]
    initial_tables = write_tables(
        tmp_path / "earlier",
        game_ledger=[row for row in rows if row[-1] < median_timestamp],
    )
    for tables in (initial_tables, odd):
        standings_df = streams.stream_attendance_count(spark, tables, output)
        assert_matches_sql(standings_df, tables, streams.STREAM_ATTENDANCE_COUNT_SQL)
