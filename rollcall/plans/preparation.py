"""Queries that clean fields, cast types, apply aliases and label rows."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.staged_load import rename_ledger
from rollcall.operators import staging, venues
from rollcall.operators.aliases import resolve_aliases
from rollcall.operators.states import explode_participation_states
from rollcall.operators.timeframes import tag_periods
from rollcall.plans.common import (
    PARSED_DATE_SQL,
    ZONED_LEDGER_SQL,
    parse_flag_sql,
    output_folder,
    strip_sql,
)
from rollcall.sources.tables import read_table, read_tables


def clean_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return raw and trimmed staged names; the cleaned winner is null unless the game was held."""
    return staging.clean_fields(
        *read_tables(spark, tables, "staged_headers", "staged_roster")
    )


CLEAN_FIELDS_SQL = f"""
SELECT file_id, 0 AS row_no, 'winner' AS field_name, winner AS raw_value,
       CASE WHEN game_on = 'Yes' THEN {strip_sql("winner")} END AS clean_value
FROM staged_headers
UNION
SELECT file_id, row_no, 'player', player, {strip_sql("player")} FROM staged_roster
"""


def ledger_build(spark: SparkSession, tables: str) -> DataFrame:
    """Join staged roster rows to their headers and cast types; invalid values become null."""
    return staging.build_ledger(
        *read_tables(spark, tables, "staged_headers", "staged_roster")
    )


LEDGER_BUILD_SQL = f"""
SELECT DISTINCT file_id, row_no, league_id, {PARSED_DATE_SQL} AS game_date, venue,
       {parse_flag_sql("game_on")} AS game_on, {strip_sql("player")} AS player,
       {parse_flag_sql("attend")} AS attend, {parse_flag_sql("eat")} AS eat,
       CASE WHEN game_on = 'Yes' THEN {strip_sql("winner")} END AS winner
FROM staged_roster JOIN staged_headers USING (file_id)
"""


def alias_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each league's ordered alias list into a lookup from old name to final name."""
    return resolve_aliases(read_table(spark, tables, "name_aliases"))


ALIAS_RESOLUTION_SQL = """
WITH RECURSIVE pairs AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY alias_id) AS step
  FROM name_aliases),
walk(league_id, old_name, step, name, hops) AS (
  SELECT DISTINCT league_id, old_name, 0::BIGINT, old_name, 0::BIGINT FROM pairs
  UNION ALL
  SELECT w.league_id, w.old_name, p.step, if(w.name = p.old_name, p.new_name, w.name),
         w.hops + (w.name = p.old_name)::INT
  FROM walk w JOIN pairs p ON p.league_id = w.league_id AND p.step = w.step + 1)
SELECT league_id, old_name, arg_max(name, step) AS final_name, max(hops) AS hops
FROM walk GROUP BY ALL
"""


def apply_alias_sql(column: str) -> str:
    """Build SQL that applies aliases to a column of ``r``; requires ``lookup`` to be in scope."""
    condition = f"a.league_id = r.league_id AND a.old_name = r.{column}"
    return f"coalesce((SELECT final_name FROM lookup a WHERE {condition}), r.{column})"


def apply_aliases(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply aliases to venues, players and winners; write the ledger and any key collisions."""
    release = rename_ledger(
        *read_tables(spark, tables, "game_ledger", "name_aliases"),
        output_folder(spark, output, "apply_aliases"),
    )
    return release.read("ledger")


APPLY_ALIASES_SQL = f"""
WITH lookup AS ({ALIAS_RESOLUTION_SQL})
SELECT league_id, game_date, {apply_alias_sql("venue")} AS venue, game_on,
       {apply_alias_sql("player")} AS player, attend, eat, {apply_alias_sql("winner")} AS winner,
       r.player AS source_player
FROM game_ledger r
"""


def tag_timeframes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each ledger row once per custom report period that contains its date."""
    ledger, periods = read_tables(spark, tables, "game_ledger", "report_periods")
    return tag_periods(ledger.drop("loaded_at"), periods)


TAG_TIMEFRAMES_SQL = """
SELECT period_id, period_name AS timeframe, g.* EXCLUDE (loaded_at)
FROM game_ledger g JOIN report_periods
  ON coalesce(start_date <= game_date, true) AND coalesce(game_date < end_date, true)
"""


def venue_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Label each ledger row as inside or outside its league's home area."""
    ledger, venue_lists = read_tables(spark, tables, "game_ledger", "venue_lists")
    return venues.with_venue_zone(ledger.drop("loaded_at"), venue_lists)


VENUE_ZONE_SQL = f"SELECT * EXCLUDE (loaded_at) FROM ({ZONED_LEDGER_SQL})"


def participation_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per ledger key and matching participation state."""
    return explode_participation_states(
        *read_tables(spark, tables, "game_ledger", "leagues")
    )


PARTICIPATION_FILTER_SQL = """
SELECT * FROM (
  SELECT league_id, game_date, player, unnest([
           if(game_on, 'held', 'cancelled'),
           if(game_on AND attend, 'played', NULL),
           if(game_on AND attend AND eat, 'ate', NULL),
           if(game_on AND attend IS NULL, 'no_reply', NULL),
           if(game_on AND attend AND venue = featured_venue, 'played_at_venue', NULL),
           if(game_on AND attend AND player = first_anchor, 'anchor_played', NULL)]) AS state
  FROM game_ledger LEFT JOIN leagues USING (league_id))
WHERE state IS NOT NULL
"""
