"""Queries that load a staged batch or incrementally update stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.staged_load import load_batch, merged_ledger, upsert_batch
from rollcall.jobs.standings import get_load_watermark, refresh_standings
from rollcall.plans.audits import FIELD_FAULTS_SQL, RENAMED_LINES_SQL
from rollcall.plans.common import TAGGED_LEDGER_SQL, output_folder
from rollcall.plans.preparation import LEDGER_BUILD_SQL
from rollcall.sources.tables import read_table, read_tables

_BATCH_TABLES = ("staged_headers", "staged_roster", "venue_lists")
_WEEK_MICROS = timedelta(weeks=1) // timedelta(microseconds=1)


def staged_load_quarantine(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load valid staged files, quarantine the rest, and return each file's status."""
    release = load_batch(
        *read_tables(spark, tables, *_BATCH_TABLES, "name_aliases"),
        output_folder(spark, output, "staged_load_quarantine"),
        settings,
    )
    return release.read("file_status")


STAGED_LOAD_QUARANTINE_SQL = f"""
WITH invalid AS (SELECT file_id FROM ({FIELD_FAULTS_SQL})),
lines AS (
  SELECT l.*, file_name FROM ({RENAMED_LINES_SQL}) l JOIN staged_headers USING (file_id)
  WHERE file_id NOT IN (FROM invalid)),
repeats AS (
  SELECT b.file_id FROM lines a JOIN lines b USING (league_id, game_date, player)
  WHERE (a.file_name, a.file_id, a.row_no) < (b.file_name, b.file_id, b.row_no))
SELECT file_id, league_id,
       CASE WHEN file_id IN (FROM invalid) THEN 'invalid'
            WHEN file_id IN (FROM repeats) THEN 'duplicate' ELSE 'loaded' END AS status,
       (SELECT count(DISTINCT row_no) FROM staged_roster r WHERE r.file_id = h.file_id)
         AS roster_rows
FROM staged_headers h
"""


def ledger_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert valid staged files into a copy of the ledger and record each row's outcome."""
    release = upsert_batch(
        *read_tables(spark, tables, "game_ledger", *_BATCH_TABLES),
        output_folder(spark, output, "ledger_upsert"),
        settings,
    )
    return merged_ledger(release).drop("loaded_at")


LEDGER_UPSERT_SQL = f"""
WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM game_ledger),
staged AS (
  SELECT l.* EXCLUDE (file_id, row_no)
  FROM ({LEDGER_BUILD_SQL}) l JOIN staged_headers h USING (file_id)
  WHERE file_id NOT IN (SELECT file_id FROM ({FIELD_FAULTS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY l.league_id, l.game_date, player
                             ORDER BY received_at DESC, file_id DESC, row_no DESC) = 1)
SELECT s.*, CASE WHEN o.player IS NULL THEN 'inserted'
                 WHEN s IS NOT DISTINCT FROM o THEN 'unchanged' ELSE 'updated' END AS outcome
FROM staged s LEFT JOIN stored o USING (league_id, game_date, player)
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN staged USING (league_id, game_date, player)
"""


def standings_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the standings as of a week before the last load, then apply that week's changes."""
    ledger = read_table(spark, tables, "game_ledger")
    folder = output_folder(spark, output, "standings_refresh")
    watermark = get_load_watermark(ledger)
    refresh_standings(ledger, folder, watermark - _WEEK_MICROS - 1, settings.timeframes)
    return refresh_standings(ledger, folder, watermark, settings.timeframes).read(
        "changes"
    )


STANDINGS_REFRESH_SQL = f"""
WITH aged AS (
  SELECT *, epoch_us(loaded_at) < (SELECT epoch_us(max(loaded_at)) FROM game_ledger)
                                  - 168 * 3600 * 1000000::BIGINT AS is_old
  FROM ({TAGGED_LEDGER_SQL}) WHERE game_on),
credits AS (
  SELECT league_id, timeframe, player, game_date, is_old, false AS won FROM aged WHERE attend
  UNION ALL
  SELECT league_id, timeframe, winner, game_date, is_old, true FROM aged WHERE winner IS NOT NULL)
SELECT league_id, timeframe, player,
       count(*) FILTER (NOT won AND is_old) AS old_attendance_count,
       count(*) FILTER (NOT won) AS attendance_count,
       count(DISTINCT game_date) FILTER (won AND is_old) AS old_win_count,
       count(DISTINCT game_date) FILTER (won) AS win_count
FROM credits GROUP BY ALL
HAVING attendance_count > old_attendance_count OR win_count > old_win_count
"""
