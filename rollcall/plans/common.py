"""Shared helpers for the named queries: output folder resolution and SQL fragments."""

import logging

from pyspark.sql import SparkSession

from rollcall.storage import new_folder

_log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, output: str | None, query_name: str) -> str:
    """Return ``output`` if set, otherwise a new folder in shared storage."""
    folder = output or new_folder(spark, query_name).uri
    _log.info("%s writes to %s", query_name, folder)
    return folder


def strip_sql(column: str) -> str:
    """Build SQL that trims whitespace and NUL characters and converts empty strings to null."""
    return rf"nullif(regexp_replace({column}, '^[\x00\t-\r ]+|[\x00\t-\r ]+$', '', 'g'), '')"


def parse_flag_sql(column: str) -> str:
    """Build SQL that parses a Yes/No column as a boolean."""
    return f"CASE {column} WHEN 'Yes' THEN true WHEN 'No' THEN false END"


PARSED_DATE_SQL = """
CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND game_date >= '0001'
     THEN try_cast(game_date AS DATE) END"""

SEASON_SQL = (
    "CAST(year(game_date) - (strftime(game_date, '%m-%d') < '09-13')::INT AS INT)"
)

TIMEFRAMES_SQL = """
SELECT * FROM (VALUES ('Current Year', DATE '2018-09-13', DATE 'infinity'),
                      ('Previous Year', DATE '2017-09-13', DATE '2018-09-13'),
                      ('All Data', DATE '-infinity', DATE 'infinity')) t(timeframe, opens, closes)
"""

ZONED_LEDGER_SQL = """
SELECT g.*, CASE WHEN EXISTS (
         SELECT 1 FROM venue_lists v
         WHERE v.league_id = g.league_id AND v.list_name = 'outside' AND v.venue = g.venue)
       THEN 'outside' ELSE 'inside' END AS zone
FROM game_ledger g
"""

TAGGED_LEDGER_SQL = f"""
SELECT timeframe, g.* FROM ({ZONED_LEDGER_SQL}) g
JOIN ({TIMEFRAMES_SQL}) ON opens <= game_date AND game_date < closes
"""
