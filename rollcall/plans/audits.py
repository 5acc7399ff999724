"""Data quality queries for staged batches and the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import consistency
from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.staged_load import audit_batch
from rollcall.operators import audits, verdicts
from rollcall.operators.aliases import rename, resolve_aliases
from rollcall.operators.staging import build_ledger
from rollcall.plans.common import PARSED_DATE_SQL, output_folder, strip_sql
from rollcall.plans.preparation import (
    ALIAS_RESOLUTION_SQL,
    LEDGER_BUILD_SQL,
    apply_alias_sql,
)
from rollcall.sources.tables import read_table, read_tables


def check_venue(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged sheets whose venue is not in their league's allowlist."""
    return audits.check_venue(
        *read_tables(spark, tables, "staged_headers", "venue_lists")
    )


CHECK_VENUE_SQL = """
SELECT file_id, league_id, 0 AS row_no, 'venue' AS rule, venue AS bad_value FROM staged_headers h
WHERE venue IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM venue_lists v
  WHERE v.league_id = h.league_id AND v.list_name = 'allowed' AND v.venue = h.venue)
"""


def check_weekday(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find staged sheets not dated on the configured weekday (Thursday by default)."""
    return audits.check_weekday(
        read_table(spark, tables, "staged_headers"), settings.weekday
    )


CHECK_WEEKDAY_SQL = f"""
SELECT file_id, league_id, 0 AS row_no, 'weekday' AS rule, game_date AS bad_value
FROM staged_headers WHERE dayname({PARSED_DATE_SQL}) <> 'Thursday'
"""


def check_game_on(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged sheets with a missing or invalid ``game_on`` flag."""
    return audits.check_game_on(read_table(spark, tables, "staged_headers"))


CHECK_GAME_ON_SQL = """
SELECT file_id, league_id, 0 AS row_no, 'game_on' AS rule, game_on AS bad_value
FROM staged_headers WHERE game_on IS NULL OR game_on NOT IN ('Yes', 'No')
"""


def check_winner(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged sheets where the game was held but the winner is missing."""
    return audits.check_winner(read_table(spark, tables, "staged_headers"))


CHECK_WINNER_SQL = f"""
SELECT file_id, league_id, 0 AS row_no, 'winner' AS rule, winner AS bad_value
FROM staged_headers WHERE game_on = 'Yes' AND {strip_sql("winner")} IS NULL
"""


def check_attend(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged roster rows with an invalid attendance reply."""
    return audits.check_attend(read_table(spark, tables, "staged_roster"))


CHECK_ATTEND_SQL = """
SELECT DISTINCT file_id, row_no, 'attend' AS rule, attend AS bad_value
FROM staged_roster WHERE attend NOT IN ('Yes', 'No')
"""


def check_eat(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged roster rows with an invalid meal reply."""
    return audits.check_eat(read_table(spark, tables, "staged_roster"))


CHECK_EAT_SQL = """
SELECT DISTINCT file_id, row_no, 'eat' AS rule, eat AS bad_value
FROM staged_roster WHERE eat NOT IN ('Yes', 'No')
"""


def check_required(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged sheets without a valid date and roster rows without a player."""
    return audits.check_required(
        *read_tables(spark, tables, "staged_headers", "staged_roster")
    )


_UNDATED_SQL = f"""
SELECT file_id, 0 AS row_no, 'date' AS rule, game_date AS bad_value
FROM staged_headers WHERE {PARSED_DATE_SQL} IS NULL
"""

_UNNAMED_SQL = f"""
SELECT DISTINCT file_id, row_no, 'player' AS rule, player AS bad_value
FROM staged_roster WHERE {strip_sql("player")} IS NULL
"""

CHECK_REQUIRED_SQL = f"{_UNDATED_SQL} UNION ALL {_UNNAMED_SQL}"

HEADER_FAULTS_SQL = "UNION ALL BY NAME".join(
    [
        CHECK_VENUE_SQL,
        _UNDATED_SQL,
        CHECK_WEEKDAY_SQL,
        CHECK_GAME_ON_SQL,
        CHECK_WINNER_SQL,
    ]
)

FIELD_FAULTS_SQL = f"""
SELECT h.league_id, file_id, file_name, row_no, rule, bad_value
FROM ({HEADER_FAULTS_SQL} UNION ALL BY NAME {_UNNAMED_SQL}
      UNION ALL BY NAME {CHECK_ATTEND_SQL} UNION ALL BY NAME {CHECK_EAT_SQL})
JOIN staged_headers h USING (file_id)
"""

RENAMED_LINES_SQL = f"""
WITH lookup AS ({ALIAS_RESOLUTION_SQL})
SELECT file_id, row_no, league_id, game_date, {apply_alias_sql("player")} AS player
FROM ({LEDGER_BUILD_SQL}) r
"""


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate players per date, within or across staged files, after applying aliases."""
    ledger = build_ledger(
        *read_tables(spark, tables, "staged_headers", "staged_roster")
    )
    lookup = resolve_aliases(read_table(spark, tables, "name_aliases"))
    return audits.check_unique(rename(ledger, lookup, ["player"]))


CHECK_UNIQUE_SQL = f"""
SELECT league_id, game_date, player, count(*) AS n, count(DISTINCT file_id) AS file_count
FROM ({RENAMED_LINES_SQL}) WHERE game_date IS NOT NULL AND player IS NOT NULL
GROUP BY ALL HAVING n > 1
"""


def first_violation(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first violation that blocks each league's staged batch from loading."""
    batch = read_tables(spark, tables, "staged_headers", "staged_roster", "venue_lists")
    violations = audits.find_field_violations(*batch, settings.weekday)
    return verdicts.find_first_violation(violations, check_unique(spark, tables))


_RULES_SQL = ", ".join(
    f"({rule_no}, '{rule}', $${message}$$)"
    for rule_no, (rule, message) in enumerate(audits.RULES.items())
)

FIRST_VIOLATION_SQL = f"""
WITH rules(rule_no, rule, problem) AS (VALUES {_RULES_SQL}),
in_files AS (
  SELECT f.* FROM ({FIELD_FAULTS_SQL}) f JOIN rules USING (rule)
  QUALIFY row_number() OVER (
    PARTITION BY league_id ORDER BY file_name, file_id, row_no, rule_no) = 1),
repeats AS (
  SELECT league_id, game_date, 'duplicate' AS rule, player AS bad_value
  FROM ({CHECK_UNIQUE_SQL}) WHERE league_id NOT IN (SELECT league_id FROM in_files)
  QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY game_date, player) = 1)
SELECT league_id, file_id, file_name, row_no, rule, bad_value,
       concat_ws(': ', concat_ws(', ', file_name, 'row ' || nullif(row_no, 0), game_date),
                 problem, 'found ''' || bad_value || '''') AS message
FROM (FROM in_files UNION ALL BY NAME FROM repeats) JOIN rules USING (rule)
"""


def league_quality_summary(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all field violations in the staged batch and return counts per league and rule."""
    release = audit_batch(
        *read_tables(spark, tables, "staged_headers", "staged_roster", "venue_lists"),
        output_folder(spark, output, "league_quality_summary"),
        settings,
    )
    return release.read("league_quality")


LEAGUE_QUALITY_SUMMARY_SQL = f"""
SELECT league_id, count(DISTINCT h.file_id) AS file_count,
       count(DISTINCT f.file_id) AS faulty_files,
       count(*) FILTER (rule = 'venue') AS venue_faults,
       count(*) FILTER (rule = 'date') AS date_faults,
       count(*) FILTER (rule = 'weekday') AS weekday_faults,
       count(*) FILTER (rule = 'game_on') AS game_on_faults,
       count(*) FILTER (rule = 'winner') AS winner_faults,
       count(*) FILTER (rule = 'player') AS player_faults,
       count(*) FILTER (rule = 'attend') AS attend_faults,
       count(*) FILTER (rule = 'eat') AS eat_faults
FROM staged_headers h LEFT JOIN ({FIELD_FAULTS_SQL}) f USING (league_id, file_id) GROUP BY ALL
"""


def missing_weeks(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find game days with no sheet between each league's first and last dates."""
    return audits.missing_weeks(
        read_table(spark, tables, "game_ledger"), settings.weekday
    )


MISSING_WEEKS_SQL = """
SELECT * FROM (
  SELECT league_id,
         unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS game_date
  FROM game_ledger GROUP BY league_id)
WHERE dayname(game_date) = 'Thursday'
EXCEPT SELECT league_id, game_date FROM game_ledger
"""


def ledger_consistency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find game dates that pass validation with conflicting headers, no winner or no attendees."""
    return consistency.ledger_consistency_audit(
        read_table(spark, tables, "game_ledger")
    )


LEDGER_CONSISTENCY_AUDIT_SQL = """
SELECT * FROM (
  SELECT league_id, game_date, unnest([
           if(count(DISTINCT venue) > 1, 'several_venues', NULL),
           if(count(DISTINCT winner) > 1, 'several_winners', NULL),
           if(count(winner) < count(*), 'no_winner', NULL),
           if(count(*) FILTER (attend) = 0, 'nobody_played', NULL)]) AS finding
  FROM game_ledger WHERE game_on GROUP BY league_id, game_date)
WHERE finding IS NOT NULL
UNION
SELECT league_id, game_date, 'mixed_status' FROM game_ledger
GROUP BY league_id, game_date HAVING count(DISTINCT game_on) = 2
UNION
SELECT league_id, game_date, 'winner_absent' FROM (
  SELECT league_id, game_date, winner FROM game_ledger WHERE game_on AND winner IS NOT NULL
  EXCEPT SELECT league_id, game_date, player FROM game_ledger WHERE game_on AND attend)
"""


def alias_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely typos: names in a league at edit distance 1 that never share a game date."""
    return consistency.alias_candidates(
        *read_tables(spark, tables, "game_ledger", "name_aliases")
    )


# DuckDB's built-in edit distance counts bytes, so compare names by code point instead.
ALIAS_CANDIDATES_SQL = """
WITH names AS (
  SELECT league_id, player, count(*) AS n, list(game_date) AS dates FROM game_ledger GROUP BY ALL)
SELECT league_id, r.player AS rare_name, c.player AS common_name, r.n AS rare_rows,
       c.n AS common_rows,
       EXISTS (SELECT 1 FROM name_aliases a WHERE a.league_id = r.league_id
               AND list_sort([old_name, new_name]) = list_sort([r.player, c.player])) AS is_known
FROM names r JOIN names c USING (league_id)
WHERE (c.n > r.n OR (c.n = r.n AND c.player < r.player)) AND NOT list_has_any(r.dates, c.dates)
  AND list_bool_or([
        left(r.player, i) = left(c.player, i) AND (
          substr(r.player, i + 2) IN (substr(c.player, i + 1), substr(c.player, i + 2))
          OR substr(r.player, i + 1) = substr(c.player, i + 2))
        FOR i IN range(length(r.player) + 1)])
"""


def settings_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find anchors and featured or outside venues that are aliased or absent from the ledger."""
    return consistency.settings_audit(
        *read_tables(spark, tables, "game_ledger", "leagues", "venue_lists"),
        resolve_aliases(read_table(spark, tables, "name_aliases")),
    )


SETTINGS_AUDIT_SQL = f"""
WITH lookup AS ({ALIAS_RESOLUTION_SQL}),
settings AS (
  SELECT league_id, unnest(['first_anchor', 'second_anchor', 'featured_venue']) AS setting,
         unnest([first_anchor, second_anchor, featured_venue]) AS name FROM leagues
  UNION SELECT league_id, 'outside_venue', venue FROM venue_lists WHERE list_name = 'outside'),
seen AS (
  SELECT DISTINCT league_id, unnest(['%anchor', '%anchor', '%venue', '%venue']) AS fits,
         unnest([player, {apply_alias_sql("player")}, venue, {apply_alias_sql("venue")}]) AS name
  FROM game_ledger r)
SELECT *, 'never_seen' AS finding FROM settings r WHERE name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.league_id = r.league_id AND s.name = r.name AND setting LIKE fits)
UNION ALL
SELECT *, 'renamed' FROM settings r WHERE name <> {apply_alias_sql("name")}
"""
