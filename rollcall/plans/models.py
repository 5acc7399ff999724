"""Queries that fit models on the ledger."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.models import forecast, odds, segments, strength
from rollcall.sources.tables import read_table


def player_strength(spark: SparkSession, tables: str) -> DataFrame:
    """Rate players by wins, adjusted for the number and strength of their opponents."""
    return strength.player_strength(read_table(spark, tables, "game_ledger"))


PLAYER_STRENGTH_SQL = """
WITH RECURSIVE seats AS (
  SELECT league_id, game_date, venue, winner, player FROM game_ledger WHERE game_on AND attend
  WINDOW game AS (PARTITION BY league_id, game_date, venue, winner)
  QUALIFY count(*) OVER game > 1 AND bool_or(player = winner) OVER game),
ratings(step, league_id, player, rated_games, rated_wins, strength) AS (
  SELECT DISTINCT 0, league_id, player, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM seats
  UNION ALL
  SELECT step + 1, league_id, player, count(*), count(*) FILTER (player = winner),
         (1 + count(*) FILTER (player = winner)) / (1 + sum(1 / total))
  FROM (SELECT *, sum(strength) OVER (PARTITION BY league_id, game_date, venue, winner) AS total
        FROM seats JOIN ratings USING (league_id, player) WHERE step < 20)
  GROUP BY step, league_id, player)
SELECT * EXCLUDE (step) FROM ratings WHERE step = 20
"""


def attendance_forecast(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict attendance probability for this season's players, training on earlier seasons."""
    ledger = read_table(spark, tables, "game_ledger")
    return forecast.attendance_forecast(ledger, settings.season_start)


def winner_odds(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict attendees' win probabilities for this season's games, training on earlier seasons."""
    return odds.winner_odds(
        read_table(spark, tables, "game_ledger"), settings.season_start
    )


def player_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Group all players into four segments by attendance, reply and meal behavior."""
    return segments.segment_players(read_table(spark, tables, "game_ledger"))
