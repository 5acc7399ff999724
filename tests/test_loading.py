"""Tests for load job output, idempotency and recovery after interruption."""

from datetime import date

import pytest

from rollcall import Settings
from rollcall.jobs.staged_load import merged_ledger
from rollcall.jobs.standings import get_load_watermark, refresh_standings
from rollcall.plans import audits, ingestion, loading
from rollcall.plans.preparation import (
    ALIAS_RESOLUTION_SQL,
    LEDGER_BUILD_SQL,
    apply_alias_sql,
)
from rollcall.plans.reports import ATTENDANCE_COUNT_SQL, WIN_COUNT_SQL
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_table
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.stops import stopped
from tests.support.tables import write_tables

MICROS_PER_DAY = 24 * 3600 * 10**6

LOADED_FILES_SQL = f"""
SELECT file_id FROM ({loading.STAGED_LOAD_QUARANTINE_SQL}) WHERE status = 'loaded'
"""

STANDINGS_SQL = f"""
SELECT league_id, timeframe, player, coalesce(attendance_count, 0) AS attendance_count,
       coalesce(win_count, 0) AS win_count
FROM ({ATTENDANCE_COUNT_SQL})
FULL JOIN (SELECT *, winner AS player FROM ({WIN_COUNT_SQL}) WHERE winner IS NOT NULL)
USING (league_id, timeframe, player)
"""


def test_audit_writes_all_violations(spark, odd, output):
    audits.league_quality_summary(spark, odd, output)
    assert_matches_sql(
        get_latest_release(spark, output).read("faults"), odd, audits.FIELD_FAULTS_SQL
    )


def test_staged_rows_are_loaded_or_quarantined_exactly_once_after_restart(
    spark, odd, output
):
    with stopped():
        loading.staged_load_quarantine(spark, odd, output)
    loading.staged_load_quarantine(spark, odd, output)

    release = get_latest_release(spark, output)
    assert_matches_sql(
        release.read("ledger"),
        odd,
        f"""WITH lookup AS ({ALIAS_RESOLUTION_SQL})
            SELECT league_id, game_date, {apply_alias_sql("venue")} AS venue, game_on,
                   {apply_alias_sql("player")} AS player, attend, eat, {apply_alias_sql("winner")} AS winner
            FROM ({LEDGER_BUILD_SQL}) r WHERE file_id IN ({LOADED_FILES_SQL})""",
    )
    keys = collect_sorted_rows(
        release.read("ledger"), "league_id", "game_date", "player"
    )
    assert len(set(keys)) == len(keys) > 0
    for table in ("headers", "roster"):
        assert_matches_sql(
            release.read(f"quarantined_{table}").drop("reasons", "received_at"),
            odd,
            f"""SELECT DISTINCT * EXCLUDE (received_at) FROM staged_{table}
                WHERE file_id NOT IN ({LOADED_FILES_SQL})""",
        )
    reasons = {
        tuple(row.reasons) for row in release.read("quarantined_roster").collect()
    }
    assert {("duplicate",), ("no_header",), ("date",)} <= reasons


def test_upsert_is_idempotent(spark, odd, output):
    first_run_df = loading.ledger_upsert(spark, odd, output)
    merged_rows = collect_sorted_rows(
        get_latest_release(spark, output).read("ledger").drop("outcome")
    )
    second_run_df = loading.ledger_upsert(spark, odd, output)

    assert {("inserted",), ("updated",)} <= set(
        collect_sorted_rows(first_run_df, "outcome")
    )
    assert set(collect_sorted_rows(second_run_df, "outcome")) == {("unchanged",)}
    release = get_latest_release(spark, output)
    assert collect_sorted_rows(release.read("ledger").drop("outcome")) == merged_rows
    invalid_files_sql = f"SELECT DISTINCT file_id FROM ({audits.FIELD_FAULTS_SQL})"
    assert_matches_sql(
        release.read("quarantined_headers").select("file_id"), odd, invalid_files_sql
    )


def test_interrupted_upsert_preserves_previous_ledger_and_completes_on_restart(
    spark, odd, output, tmp_path
):
    previous_rows = collect_sorted_rows(
        loading.ledger_upsert(spark, odd, output).drop("outcome")
    )
    next_batch = generate_edge_case_tables(seed=8)
    staged_tables = write_tables(tmp_path / "staged", **next_batch)

    with stopped():
        loading.ledger_upsert(spark, staged_tables, output)
    stored_df = merged_ledger(get_latest_release(spark, output))
    assert collect_sorted_rows(stored_df.drop("outcome", "loaded_at")) == previous_rows

    reference_tables = write_tables(
        tmp_path / "both", **next_batch | {"game_ledger": previous_rows}
    )
    merged_df = loading.ledger_upsert(spark, staged_tables, output)
    assert_matches_sql(merged_df, reference_tables, loading.LEDGER_UPSERT_SQL)
    *existing_paths, new_path = get_latest_release(spark, output).paths("ledger")
    assert all("/0000000001-" in path for path in existing_paths)
    assert (
        spark.read.parquet(new_path).count()
        == merged_df.filter("outcome != 'unchanged'").count()
    )


def test_upserts_batch_into_ledger_loaded_from_archives(spark, odd, output, tmp_path):
    loaded_rows = collect_sorted_rows(ingestion.archives_to_ledger(spark, odd, output))
    reference_tables = write_tables(
        tmp_path / "both",
        **generate_edge_case_tables(seed=7) | {"game_ledger": loaded_rows},
    )
    assert_matches_sql(
        loading.ledger_upsert(spark, odd, output),
        reference_tables,
        loading.LEDGER_UPSERT_SQL,
    )


def test_refreshed_standings_match_full_recompute(spark, tables, output):
    loading.standings_refresh(spark, tables, output)
    assert_matches_sql(
        get_latest_release(spark, output).read("standings"), tables, STANDINGS_SQL
    )


def test_interrupted_and_repeated_refreshes_do_not_double_count(spark, odd, output):
    ledger_df = read_table(spark, odd, "game_ledger")
    watermark = get_load_watermark(ledger_df)
    refresh_standings(ledger_df, output, watermark - 6 * MICROS_PER_DAY)
    with stopped():
        refresh_standings(ledger_df, output, watermark - 4 * MICROS_PER_DAY)
    with stopped(after_publishing=True):
        refresh_standings(ledger_df, output, watermark - 2 * MICROS_PER_DAY)
    refresh_standings(ledger_df, output, watermark - 5 * MICROS_PER_DAY)
    refresh_standings(ledger_df, output)
    rerun_release = refresh_standings(ledger_df, output)

    assert rerun_release.read("changes").isEmpty()
    assert_matches_sql(rerun_release.read("standings"), odd, STANDINGS_SQL)


def test_standings_refresh_rejects_changed_timeframes(spark, odd, output):
    ledger_df = read_table(spark, odd, "game_ledger")
    refresh_standings(ledger_df, output)
    with pytest.raises(ValueError, match="other timeframes"):
        refresh_standings(
            ledger_df, output, timeframes=Settings(date(2019, 9, 12)).timeframes
        )
