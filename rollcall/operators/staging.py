"""Convert staged text into typed ledger rows.

A batch is a DataFrame of headers, one per ``file_id``, and a DataFrame of roster lines. Invalid
values never raise errors or drop rows here; :mod:`rollcall.operators.audits` reports them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_date
from rollcall.functions.text import YES, parse_flag, strip_name
from rollcall.operators.sheets import ROSTER_COLUMNS
from rollcall.schemas import LEDGER_COLUMNS, LINE_KEY

# Sentinel row number for a sheet's header.
HEADER_ROW = 0


def parse_header_date(headers: DataFrame) -> Column:
    """Parse the header date, returning null if it is missing or invalid.

    Headers extracted from cells have a ``date_kind`` and require a date-typed cell. Other headers
    accept text in yyyy-MM-dd format.
    """
    parsed = parse_date("game_date")
    if "date_kind" in headers.columns:
        return F.when(F.col("date_kind") == "date", parsed)
    return parsed


def clean_winner() -> Column:
    """Return the stripped winner name if the game was held, otherwise null."""
    return F.when(F.col("game_on") == YES, strip_name("winner"))


def deduplicate_lines(roster: DataFrame) -> DataFrame:
    """Remove duplicate roster lines caused by repeated delivery."""
    return roster.select(*LINE_KEY, *ROSTER_COLUMNS).distinct()


def clean_fields(headers: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the ``raw_value`` and ``clean_value`` of every winner and player in a batch."""
    winners = headers.select(
        "file_id",
        F.lit(HEADER_ROW).alias("row_no"),
        F.lit("winner").alias("field_name"),
        F.col("winner").alias("raw_value"),
        clean_winner().alias("clean_value"),
    )
    players = deduplicate_lines(roster).select(
        *LINE_KEY,
        F.lit("player").alias("field_name"),
        F.col("player").alias("raw_value"),
        strip_name("player").alias("clean_value"),
    )
    return winners.unionByName(players)


def build_ledger(
    headers: DataFrame, roster: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each header to its roster lines. Values that cannot be parsed become null.

    Returns ``file_id``, ``row_no``, the ledger columns and any ``extra_columns`` from the headers.
    """
    games = headers.select(
        "file_id",
        "league_id",
        parse_header_date(headers).alias("game_date"),
        "venue",
        parse_flag("game_on").alias("game_on"),
        clean_winner().alias("winner"),
        *extra_columns,
    )
    lines = roster.select(
        *LINE_KEY,
        strip_name("player").alias("player"),
        parse_flag("attend").alias("attend"),
        parse_flag("eat").alias("eat"),
    )
    return (
        lines.distinct()
        .join(games, "file_id")
        .select(*LINE_KEY, *LEDGER_COLUMNS, *extra_columns)
    )
