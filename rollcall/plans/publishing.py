"""Queries that publish the stored ledger and its reports."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.league_workbooks import publish_workbooks
from rollcall.jobs.reporting import export_ledger, publish_reports
from rollcall.plans import members, reports
from rollcall.plans.common import TAGGED_LEDGER_SQL, output_folder
from rollcall.reports.report_set import build_report_set
from rollcall.sources.tables import read_table, read_tables

_REPORT_TABLES = ("game_ledger", "leagues", "venue_lists", "member_profiles")


def raw_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the ledger as CSV for each timeframe, with booleans as Yes/No, and read it back."""
    ledger = read_table(spark, tables, "game_ledger")
    release = export_ledger(
        ledger, output_folder(spark, output, "raw_export"), settings
    )
    return release.read("raw_export")


RAW_EXPORT_SQL = f"""
SELECT timeframe, league_id, game_date, venue, if(game_on, 'Yes', 'No') AS game_on, player,
       CASE WHEN attend THEN 'Yes' WHEN NOT attend THEN 'No' END AS attend,
       CASE WHEN eat THEN 'Yes' WHEN NOT eat THEN 'No' END AS eat, winner
FROM ({TAGGED_LEDGER_SQL})
"""


def report_set_write(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish all reports on the stored ledger as one release and return its manifest."""
    release = publish_reports(
        *read_tables(spark, tables, *_REPORT_TABLES),
        output_folder(spark, output, "report_set_write"),
        settings,
        file_format,
    )
    return release.read("manifest")


REPORT_SQL_BY_NAME = {
    "raw_export": RAW_EXPORT_SQL,
    "attendance_count": reports.ATTENDANCE_COUNT_SQL,
    "host_count": reports.HOST_COUNT_SQL,
    "win_count": reports.WIN_COUNT_SQL,
    "win_count_outside": reports.WIN_COUNT_OUTSIDE_SQL,
    "win_count_inside": reports.WIN_COUNT_INSIDE_SQL,
    "win_rate": reports.WIN_RATE_SQL,
    "last_win": reports.LAST_WIN_SQL,
    "time_played": reports.TIME_PLAYED_SQL,
    "no_reply_count": reports.NO_REPLY_COUNT_SQL,
    "avg_players_by_venue": reports.AVG_PLAYERS_BY_VENUE_SQL,
    "games_held_share": reports.GAMES_HELD_SHARE_SQL,
    "zone_share": reports.ZONE_SHARE_SQL,
    "attribute_ranking_desc": members.ATTRIBUTE_RANKING_DESC_SQL,
    "attribute_ranking_asc": members.ATTRIBUTE_RANKING_ASC_SQL,
    "last_played": reports.LAST_PLAYED_SQL,
    "attribute_count_ranking": members.ATTRIBUTE_COUNT_RANKING_SQL,
    "attribute_group_totals": members.ATTRIBUTE_GROUP_TOTALS_SQL,
    "eat_count": reports.EAT_COUNT_SQL,
    "co_attendance": reports.CO_ATTENDANCE_SQL,
    "venue_exposure": reports.VENUE_EXPOSURE_SQL,
    "co_attendance_second": reports.CO_ATTENDANCE_SECOND_SQL,
}

REPORT_SET_WRITE_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS report, {report_no} AS report_no, count(*) AS row_count,
       count(DISTINCT league_id) AS league_count
FROM ({sql})
""" for report_no, (name, sql) in enumerate(REPORT_SQL_BY_NAME.items(), start=1))


def league_workbook_publish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one ``.xlsx`` report workbook per league and return a listing of their sheets."""
    release = publish_workbooks(
        build_report_set(*read_tables(spark, tables, *_REPORT_TABLES), settings),
        output_folder(spark, output, "league_workbook_publish"),
    )
    return release.read("workbooks")
