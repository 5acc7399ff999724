"""Tests that incremental jobs' shuffle and write volumes depend on batch size, not stored data."""

from datetime import UTC, date, datetime, timedelta

import pytest

from rollcall.jobs.staged_load import upsert_batch
from rollcall.jobs.standings import refresh_standings
from rollcall.streaming.ledger import track_streaks
from rollcall.streaming.staging import join_headers_to_roster
from rollcall.streaming.uploads import ingest_workbooks
from tests.support.events import recorded
from tests.support.inbox import FileStreamSource
from tests.support.tables import create_dataframe
from tests.support.workbooks import build_weekly_workbook

START_DATE = date(2018, 9, 13)
BASE_TIMESTAMP = datetime(2020, 1, 6, 12, tzinfo=UTC)


def ledger_rows(league_ids, week):
    offset = timedelta(weeks=week)
    return [
        (
            n,
            START_DATE + offset,
            None,
            True,
            "Ann",
            True,
            None,
            "Ann",
            BASE_TIMESTAMP + offset,
        )
        for n in league_ids
    ]


def build_staged_rows(league_ids, week):
    headers = [
        (n, n, "week.xlsx", None, str(START_DATE), "No", None, BASE_TIMESTAMP)
        for n in league_ids
    ]
    return headers, [
        (n, 4 + week, "Ann", ["Yes", "No"][week % 2], None, BASE_TIMESTAMP)
        for n in league_ids
    ]


def uploads(spark, folder):
    source = FileStreamSource(spark, folder, "workbook_files")
    venues_df = create_dataframe(spark, "venue_lists", [])
    workbook = build_weekly_workbook(None, START_DATE, "No", None, [["Ann"], ["Bo"]])

    def run_batch(league_ids, week):
        source.deliver(
            [
                (3 * n + week, n, "week.xlsx", BASE_TIMESTAMP, workbook)
                for n in league_ids
            ]
        )
        ingest_workbooks(source.stream, venues_df, f"{folder}/out").awaitTermination()

    return run_batch


def streaks(spark, folder):
    source = FileStreamSource(spark, folder, "game_ledger")

    def run_batch(league_ids, week):
        source.deliver(ledger_rows(league_ids, week))
        track_streaks(source.stream, f"{folder}/out").awaitTermination()

    return run_batch


def pairing(spark, folder):
    sources = [
        FileStreamSource(spark, folder, table)
        for table in ("staged_headers", "staged_roster")
    ]

    def run_batch(league_ids, week):
        for source, rows in zip(sources, build_staged_rows(league_ids, week)):
            source.deliver(rows)
        join_headers_to_roster(
            *(source.stream for source in sources), f"{folder}/out"
        ).awaitTermination()

    return run_batch


def standings(spark, folder):
    rows = []

    def run_batch(league_ids, week):
        rows.extend(ledger_rows(league_ids, week))
        refresh_standings(create_dataframe(spark, "game_ledger", rows), f"{folder}/out")

    return run_batch


def merging(spark, folder):
    def run_batch(league_ids, week):
        table_names = ["game_ledger", "staged_headers", "staged_roster", "venue_lists"]
        table_rows = [
            ledger_rows(league_ids, 0),
            *build_staged_rows(league_ids, week),
            [],
        ]
        upsert_batch(
            *(
                create_dataframe(spark, *table)
                for table in zip(table_names, table_rows)
            ),
            f"{folder}/out",
        )

    return run_batch


@pytest.mark.parametrize("job", [uploads, streaks, pairing, standings, merging])
def test_batch_cost_is_independent_of_stored_data_size(spark, tmp_path, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    costs = []
    for league_count in (200, 2000):
        run_batch = job(spark, tmp_path / str(league_count))
        # The measured batch has the min and max league IDs, so range pruning alone would not help.
        run_batch([*range(league_count), 9999], week=0)
        with recorded(spark, tmp_path) as events:
            run_batch([0, 9999], week=1)
        costs.append((events.shuffled_rows, events.written_rows))
    assert costs[0] == costs[1]
    assert 0 < min(costs[0]) <= max(costs[0]) < 200
