"""Per-season and cross-league queries."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import population, seasons
from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.reporting import publish_standings_history
from rollcall.operators.totals import compute_player_totals
from rollcall.plans.common import SEASON_SQL, ZONED_LEDGER_SQL, output_folder
from rollcall.plans.reports import ATTENDANCE_COUNT_SQL, WIN_COUNT_SQL
from rollcall.sources.tables import read_table, read_tables


def season_over_season(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each player's attendance and rank between the current and previous year."""
    return seasons.season_over_season(
        read_table(spark, tables, "game_ledger"), settings
    )


SEASON_OVER_SEASON_SQL = f"""
WITH boards AS ({ATTENDANCE_COUNT_SQL})
SELECT league_id, player, coalesce(p.attendance_count, 0) AS previous_count,
       coalesce(c.attendance_count, 0) AS current_count,
       current_count - previous_count AS count_change,
       p.place AS previous_place, c.place AS current_place
FROM (FROM boards WHERE timeframe = 'Previous Year') p
FULL JOIN (FROM boards WHERE timeframe = 'Current Year') c USING (league_id, player)
"""


def season_champions(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top three winners per league and season, including ties."""
    ledger = read_table(spark, tables, "game_ledger")
    return seasons.season_champions(ledger, season_start=settings.season_start)


SEASON_CHAMPIONS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY win_count DESC) AS win_rank
FROM (SELECT league_id, {SEASON_SQL} AS season, winner, count(DISTINCT game_date) AS win_count
      FROM game_ledger WHERE game_on AND winner IS NOT NULL GROUP BY ALL)
QUALIFY win_rank <= 3
"""


def player_retention(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention per season, with players grouped into cohorts by their first season."""
    return seasons.player_retention(
        read_table(spark, tables, "game_ledger"), settings.season_start
    )


PLAYER_RETENTION_SQL = f"""
WITH plays AS (
  SELECT league_id, player, {SEASON_SQL} AS season FROM game_ledger WHERE game_on AND attend),
cohorts AS (SELECT league_id, player, min(season) AS cohort FROM plays GROUP BY ALL),
sizes AS (SELECT league_id, cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT league_id, cohort, season, count(DISTINCT player) AS active_players, cohort_size,
       active_players / cohort_size AS retention
FROM plays JOIN cohorts USING (league_id, player) JOIN sizes USING (league_id, cohort)
GROUP BY league_id, cohort, season, cohort_size
"""


def season_venue_rollup(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up game, attendance, meal and player counts by venue, season, league and overall."""
    ledger = read_table(spark, tables, "game_ledger")
    return seasons.season_venue_rollup(ledger, settings.season_start)


SEASON_VENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(league_id, season, venue)
         WHEN 0 THEN 'venue' WHEN 1 THEN 'season' WHEN 3 THEN 'league' ELSE 'all' END AS grain,
       league_id, season, venue, count(DISTINCT (league_id, game_date)) AS game_count,
       count(*) FILTER (attend) AS attendance_count, count(*) FILTER (attend AND eat) AS eat_count,
       count(DISTINCT (league_id, player)) FILTER (attend) AS player_count
FROM (SELECT *, {SEASON_SQL} AS season FROM game_ledger WHERE game_on)
GROUP BY ROLLUP (league_id, season, venue) HAVING count(*) > 0
"""


def overall_top_winners(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 winners by win count across all leagues, per timeframe."""
    ledger = read_table(spark, tables, "game_ledger")
    return population.overall_top_winners(ledger, timeframes=settings.timeframes)


OVERALL_TOP_WINNERS_SQL = f"""
SELECT timeframe, row_number() OVER (
         PARTITION BY timeframe ORDER BY win_count DESC, winner, league_id) AS place,
       league_id, winner, win_count
FROM (SELECT * EXCLUDE (place) FROM ({WIN_COUNT_SQL}) WHERE winner IS NOT NULL)
QUALIFY place <= 100
"""


def attendance_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute attendance rates by member distance band, inside and outside the home area."""
    inputs = read_tables(spark, tables, "game_ledger", "member_profiles", "venue_lists")
    return population.attendance_by_distance(*inputs)


ATTENDANCE_BY_DISTANCE_SQL = f"""
WITH profiles AS (
  FROM member_profiles QUALIFY member_id = max(member_id) OVER (PARTITION BY league_id, player))
SELECT (floor(distance_miles / 5) * 5)::INT AS band_miles, zone, count(*) AS listed_count,
       count(*) FILTER (attend) AS attendance_count,
       attendance_count / listed_count AS attendance_rate
FROM ({ZONED_LEDGER_SQL}) LEFT JOIN profiles USING (league_id, player) WHERE game_on
GROUP BY band_miles, zone
"""


def approx_active_players(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the active player count over a trailing 13-week window for each game night."""
    return population.approx_active_players(read_table(spark, tables, "game_ledger"))


def approx_attendance_quantiles(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate attendance rate percentiles across all players, to benchmark individuals."""
    totals = compute_player_totals(
        read_table(spark, tables, "game_ledger"), settings.timeframes
    )
    return population.approx_attendance_quantiles(totals)


def standings_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a snapshot of each league's season standings as of every game night."""
    ledger = read_table(spark, tables, "game_ledger")
    output_dir = output_folder(spark, output, "standings_backfill")
    return publish_standings_history(ledger, output_dir, settings).read(
        "standings_history"
    )


STANDINGS_BACKFILL_SQL = f"""
WITH games AS (SELECT *, {SEASON_SQL} AS season FROM game_ledger WHERE game_on),
seen AS (
  SELECT g.*, n.game_date AS night
  FROM (SELECT DISTINCT league_id, season, game_date FROM games) n
  JOIN games g USING (league_id, season) WHERE g.game_date <= n.game_date),
plays AS (
  SELECT league_id, season, night, player, count(*) AS attendance_count
  FROM seen WHERE attend GROUP BY ALL),
wins AS (
  SELECT league_id, night, winner AS player, count(DISTINCT game_date) AS won
  FROM seen GROUP BY league_id, night, winner),
placed AS (
  SELECT league_id, season, night AS game_date, player, attendance_count,
         coalesce(won, 0) AS win_count, round(win_count / attendance_count * 100, 1) AS win_pct,
         row_number() OVER (PARTITION BY league_id, night
                            ORDER BY win_pct DESC, attendance_count DESC, player) AS place
  FROM plays LEFT JOIN wins USING (league_id, night, player))
SELECT *, lag(place) OVER (PARTITION BY league_id, season, player ORDER BY game_date) previous_place
FROM placed
"""
