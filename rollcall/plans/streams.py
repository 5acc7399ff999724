"""Queries that backfill a streaming job from the stored tables and return its output table.

Given the ``output`` folder of an earlier run, they resume that run's backfill and then process any
rows added to the tables since. The new rows must have later timestamps.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.plans.audits import HEADER_FAULTS_SQL
from rollcall.plans.common import SEASON_SQL, output_folder
from rollcall.plans.streaks import win_runs_sql
from rollcall.sinks.releases import get_latest_release
from rollcall.sources.tables import read_table
from rollcall.streaming import ledger, staging, uploads
from rollcall.streaming.arrivals import backfill


def stream_attendance_count(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update season attendance standings incrementally as ledger rows are loaded."""
    output_dir = output_folder(spark, output, "stream_attendance_count")
    backfill(
        lambda stream: ledger.track_attendance(
            stream, output_dir, settings.season_start
        ),
        [read_table(spark, tables, "game_ledger")],
        "loaded_at",
        output_dir,
    )
    return get_latest_release(spark, output_dir).read("standings")


STREAM_ATTENDANCE_COUNT_SQL = f"""
SELECT league_id, {SEASON_SQL} AS season, player, count(*) FILTER (attend) AS attendance_count,
       count(*) FILTER (attend AND eat) AS eat_count,
       count(*) FILTER (attend IS NULL) AS no_reply_count,
       max(game_date) FILTER (attend) AS last_played_date
FROM game_ledger WHERE game_on GROUP BY ALL
"""


def stream_current_streak(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track each league's latest winner and current streak, correcting for late-arriving sheets."""
    output_dir = output_folder(spark, output, "stream_current_streak")
    backfill(
        lambda stream: ledger.track_streaks(stream, output_dir),
        [read_table(spark, tables, "game_ledger")],
        "loaded_at",
        output_dir,
    )
    return get_latest_release(spark, output_dir).read("streaks")


STREAM_CURRENT_STREAK_SQL = f"""
SELECT * FROM ({win_runs_sql("game_ledger")})
QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY end_date DESC, winner DESC) = 1
"""


def stream_header_faults(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count received sheets and their header rule violations per day."""
    output_dir = output_folder(spark, output, "stream_header_faults")
    venue_lists = read_table(spark, tables, "venue_lists")
    backfill(
        lambda headers: staging.monitor_header_violations(
            headers, venue_lists, output_dir, settings.weekday
        ),
        [read_table(spark, tables, "staged_headers")],
        "received_at",
        output_dir,
    )
    return get_latest_release(spark, output_dir).read("daily_faults")


STREAM_HEADER_FAULTS_SQL = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(DISTINCT h.file_id) AS file_count, count(DISTINCT f.file_id) AS faulty_files,
       count(*) FILTER (rule = 'venue') AS venue_faults,
       count(*) FILTER (rule = 'date') AS date_faults,
       count(*) FILTER (rule = 'weekday') AS weekday_faults,
       count(*) FILTER (rule = 'game_on') AS game_on_faults,
       count(*) FILTER (rule = 'winner') AS winner_faults
FROM staged_headers h LEFT JOIN ({HEADER_FAULTS_SQL}) f USING (file_id) GROUP BY ALL
"""


def stream_header_roster_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Match roster lines to their sheet's header with a stream-stream join."""
    output_dir = output_folder(spark, output, "stream_header_roster_join")
    backfill(
        lambda headers, roster: staging.join_headers_to_roster(
            headers, roster, output_dir
        ),
        [
            read_table(spark, tables, "staged_headers"),
            read_table(spark, tables, "staged_roster"),
        ],
        "received_at",
        output_dir,
    )
    return get_latest_release(spark, output_dir).read("lines")


STREAM_HEADER_ROSTER_JOIN_SQL = """
SELECT DISTINCT file_id, row_no, league_id, venue, game_date, game_on, winner, player, attend, eat
FROM staged_roster r JOIN staged_headers h USING (file_id)
WHERE abs(epoch_us(r.received_at) - epoch_us(h.received_at)) <= 24 * 3600 * 1000000::BIGINT
"""


def stream_workbook_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest arriving workbooks into a ledger; a corrected upload replaces the earlier one."""
    output_dir = output_folder(spark, output, "stream_workbook_ingest")
    venue_lists = read_table(spark, tables, "venue_lists")
    backfill(
        lambda files: uploads.ingest_workbooks(
            files, venue_lists, output_dir, settings.weekday
        ),
        [read_table(spark, tables, "workbook_files")],
        "uploaded_at",
        output_dir,
    )
    return uploads.read_uploaded_ledger(get_latest_release(spark, output_dir))
