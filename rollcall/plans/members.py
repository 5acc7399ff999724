"""Queries over league member profiles."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.reporting import publish_member_directory
from rollcall.plans.common import output_folder, strip_sql
from rollcall.plans.preparation import (
    ALIAS_RESOLUTION_SQL,
    APPLY_ALIASES_SQL,
    apply_alias_sql,
)
from rollcall.reports import attributes
from rollcall.sources.tables import read_table, read_tables


def _ranking_sql(columns: str, order_by: str) -> str:
    return f"""
SELECT member_id, league_id, player, {columns}, row_number() OVER (
         PARTITION BY league_id ORDER BY {order_by} NULLS LAST, player NULLS FIRST, member_id) AS place
FROM member_profiles
"""


def attribute_ranking_desc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each league's members by car horsepower, highest first."""
    return attributes.attribute_ranking_desc(
        read_table(spark, tables, "member_profiles")
    )


ATTRIBUTE_RANKING_DESC_SQL = _ranking_sql("car, horsepower", "horsepower DESC")


def attribute_ranking_asc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each league's members by distance from the league's landmark, nearest first."""
    return attributes.attribute_ranking_asc(
        read_table(spark, tables, "member_profiles")
    )


ATTRIBUTE_RANKING_ASC_SQL = _ranking_sql(
    "distance_miles, distance_miles || ' Miles' AS distance_label", "distance_miles"
)


def attribute_count_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each league's members by divorce count and add a display label."""
    return attributes.attribute_count_ranking(
        read_table(spark, tables, "member_profiles")
    )


ATTRIBUTE_COUNT_RANKING_SQL = _ranking_sql(
    "divorce_count, divorce_count || if(divorce_count = 1, ' Divorce', ' Divorces') AS count_label",
    "divorce_count DESC",
)


def attribute_group_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate member and divorce counts by league and home area."""
    return attributes.attribute_group_totals(
        read_table(spark, tables, "member_profiles")
    )


ATTRIBUTE_GROUP_TOTALS_SQL = """
SELECT league_id, home_area, count(*) AS people, sum(divorce_count)::BIGINT AS total
FROM member_profiles GROUP BY ALL
"""


def member_directory(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each league's member directory, deduplicated across aliases and profiles."""
    release = publish_member_directory(
        *read_tables(spark, tables, "game_ledger", "name_aliases", "member_profiles"),
        output_folder(spark, output, "member_directory"),
    )
    return release.read("member_directory")


MEMBER_DIRECTORY_SQL = f"""
WITH lookup AS ({ALIAS_RESOLUTION_SQL}),
listed AS (
  SELECT league_id, player, count(DISTINCT source_player) AS names,
         count(DISTINCT game_date) FILTER (n > 1) AS clashes,
         count(DISTINCT game_date) FILTER (game_on AND attend) AS games,
         min(game_date) AS first_listed, max(game_date) AS last_listed
  FROM (SELECT *, count(*) OVER (PARTITION BY league_id, player, game_date) AS n
        FROM ({APPLY_ALIASES_SQL})) GROUP BY ALL),
named AS (
  SELECT * REPLACE ({apply_alias_sql("player")} AS player)
  FROM (SELECT * REPLACE ({strip_sql("player")} AS player) FROM member_profiles) r
  WHERE r.player IS NOT NULL),
latest AS (
  SELECT *, count(*) OVER person AS profiles FROM named
  WINDOW person AS (PARTITION BY league_id, player) QUALIFY member_id = max(member_id) OVER person)
SELECT league_id, player,
       CASE WHEN profiles IS NULL THEN 'no_profile'
            WHEN names IS NULL THEN 'never_listed' ELSE 'matched' END AS status,
       coalesce(names, 0) AS name_count, coalesce(clashes, 0) AS clash_count,
       coalesce(games, 0) AS attendance_count, first_listed, last_listed,
       coalesce(profiles, 0) AS profile_count,
       member_id, car, horsepower, distance_miles, divorce_count, home_area
FROM listed FULL JOIN latest USING (league_id, player)
"""
