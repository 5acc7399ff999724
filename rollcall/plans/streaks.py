"""Queries for streaks of consecutive wins."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.staging import clean_winner, parse_header_date
from rollcall.plans.common import PARSED_DATE_SQL, output_folder, strip_sql
from rollcall.reports import streaks
from rollcall.sinks.releases import new_release
from rollcall.sources.tables import read_table


def win_runs_sql(source: str, streak_condition: str = "true") -> str:
    """Build gaps-and-islands SQL over (date, winner) pairs for all streaks, including length 1."""
    return f"""
WITH pairs AS (
  SELECT DISTINCT league_id, game_date, winner FROM {source}
  WHERE game_date IS NOT NULL AND winner IS NOT NULL),
marked AS (
  SELECT *, (winner = lag(winner) OVER w AND {streak_condition}) IS NOT TRUE AS starts FROM pairs
  WINDOW w AS (PARTITION BY league_id ORDER BY game_date, winner)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY league_id ORDER BY game_date, winner) AS run
  FROM marked)
SELECT league_id, winner, min(game_date) AS start_date, max(game_date) AS end_date,
       count(*) AS wins
FROM numbered GROUP BY league_id, winner, run
"""


def win_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of two or more wins in the staged headers, before validation or loading."""
    headers = read_table(spark, tables, "staged_headers")
    wins = headers.withColumns(
        {"game_date": parse_header_date(headers), "winner": clean_winner()}
    )
    return streaks.find_win_streaks(wins).drop("wins")


_STAGED_WINS_SQL = f"""(
  SELECT league_id, {PARSED_DATE_SQL} AS game_date, {strip_sql("winner")} AS winner
  FROM staged_headers WHERE game_on = 'Yes')"""

WIN_STREAKS_SQL = (
    f"SELECT * EXCLUDE (wins) FROM ({win_runs_sql(_STAGED_WINS_SQL)}) WHERE wins > 1"
)


def win_streaks_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of two or more wins in the ledger, where a gap over 7 days ends a streak."""
    ledger = read_table(spark, tables, "game_ledger")
    return streaks.find_win_streaks(ledger, max_gap_days=7).drop("wins")


WIN_STREAKS_STRICT_SQL = f"""
SELECT * EXCLUDE (wins)
FROM ({win_runs_sql("game_ledger", "game_date - lag(game_date) OVER w <= 7")}) WHERE wins > 1
"""


def streak_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish streaks of two or more wins with their duration in weeks."""
    report = streaks.streak_report(read_table(spark, tables, "game_ledger"))
    with new_release(spark, output_folder(spark, output, "streak_report")) as release:
        return release.write("streak_report", report)


STREAK_REPORT_SQL = f"""
SELECT league_id, 'All Data' AS timeframe, start_date, end_date, winner, wins,
       (end_date - start_date) // 7 + 1 AS weeks
FROM ({win_runs_sql("game_ledger")}) WHERE wins > 1
"""
