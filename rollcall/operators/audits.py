"""Data quality checks for a staged batch. Each returns all violations instead of failing fast."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS
from rollcall.functions.dates import next_weekday
from rollcall.functions.text import NO, YES, strip_name
from rollcall.operators.staging import HEADER_ROW, parse_header_date
from rollcall.operators.venues import ALLOWED, flag_listed
from rollcall.schemas import LEDGER_KEY, LINE_KEY, NIGHT_KEY

# The error message shown to the organiser for each rule, in reporting order.
RULES = {
    "archive": "the archive is not a complete zip file",
    "workbook": "the file is not a readable workbook",
    "venue": "the venue is not an allowed host",
    "date": "the date is missing or not a date",
    "weekday": "the date is not on the league's game day",
    "game_on": "game on must be Yes or No",
    "winner": "a game that was held needs a winner",
    "player": "the line names no player",
    "attend": "attend must be Yes, No or blank",
    "eat": "eat must be Yes, No or blank",
    "duplicate": "a player is listed more than once for a date",
    "missing_week": "a week has no sheet",
}

# The column validated by each field-level rule.
HEADER_RULES = {
    "venue": "venue",
    "date": "game_date",
    "weekday": "game_date",
    "game_on": "game_on",
    "winner": "winner",
}
ROSTER_RULES = {"player": "player", "attend": "attend", "eat": "eat"}
FIELD_RULES = HEADER_RULES | ROSTER_RULES

VIOLATION_COLUMNS = ["league_id", "file_id", "file_name", "row_no", "rule", "bad_value"]


def header_conditions(
    headers: DataFrame, weekday: int = DEFAULTS.weekday
) -> dict[str, Column]:
    """Return the violation condition for each header rule.

    The venue rule requires the ``venue_listed`` column added by :func:`flag_listed`.
    """
    game_date = parse_header_date(headers)
    return {
        "venue": F.col("venue").isNotNull() & ~F.col("venue_listed"),
        "date": game_date.isNull(),
        "weekday": F.weekday(game_date) != weekday,
        "game_on": F.col("game_on").isNull() | ~F.col("game_on").isin(YES, NO),
        "winner": (F.col("game_on") == YES) & strip_name("winner").isNull(),
    }


def roster_conditions() -> dict[str, Column]:
    """Return the violation condition for each roster rule."""
    return {
        "player": strip_name("player").isNull(),
        "attend": F.col("attend").isNotNull() & ~F.col("attend").isin(YES, NO),
        "eat": F.col("eat").isNotNull() & ~F.col("eat").isin(YES, NO),
    }


def check_venue(headers: DataFrame, venue_lists: DataFrame) -> DataFrame:
    """Find headers whose non-null venue has no exact match in the league's allowed list."""
    return _find_header_violations(
        flag_listed(headers, venue_lists, ALLOWED), ["venue"]
    )


def check_weekday(headers: DataFrame, weekday: int = DEFAULTS.weekday) -> DataFrame:
    """Find headers with a valid date that does not fall on ``weekday``."""
    return _find_header_violations(headers, ["weekday"], weekday)


def check_game_on(headers: DataFrame) -> DataFrame:
    """Find headers whose ``game_on`` is neither Yes nor No."""
    return _find_header_violations(headers, ["game_on"])


def check_winner(headers: DataFrame) -> DataFrame:
    """Find headers of held games whose winner is blank."""
    return _find_header_violations(headers, ["winner"])


def check_attend(roster: DataFrame) -> DataFrame:
    """Find roster lines whose attendance reply is not Yes, No or null."""
    return _find_roster_violations(roster, ["attend"])


def check_eat(roster: DataFrame) -> DataFrame:
    """Find roster lines whose meal reply is not Yes, No or null."""
    return _find_roster_violations(roster, ["eat"])


def check_required(headers: DataFrame, roster: DataFrame) -> DataFrame:
    """Find headers without a valid date and roster lines without a player."""
    date_violations = _find_header_violations(headers, ["date"], keys=["file_id"])
    return date_violations.unionByName(_find_roster_violations(roster, ["player"]))


def find_field_violations(
    headers: DataFrame,
    roster: DataFrame,
    venue_lists: DataFrame,
    weekday: int = DEFAULTS.weekday,
) -> DataFrame:
    """Run all field-level checks in one pass. Roster lines without a header are excluded."""
    file_columns = ["league_id", "file_id", "file_name"]
    flagged = flag_listed(headers, venue_lists, ALLOWED)
    header_violations = _find_header_violations(
        flagged, list(HEADER_RULES), weekday, file_columns
    )
    roster_violations = _find_roster_violations(roster, list(ROSTER_RULES))
    enriched_violations = roster_violations.join(
        headers.select(*file_columns), "file_id"
    )
    return header_violations.unionByName(enriched_violations)


def check_unique(df: DataFrame) -> DataFrame:
    """Find duplicate ledger keys in typed rows, with their row count ``n`` and ``file_count``."""
    per_file = df.groupBy(*LEDGER_KEY, "file_id").count()
    per_key = per_file.groupBy(*LEDGER_KEY).agg(
        F.sum("count").alias("n"), F.count("*").alias("file_count")
    )
    has_valid_key = F.col("game_date").isNotNull() & F.col("player").isNotNull()
    return per_key.filter(has_valid_key & (F.col("n") > 1))


def missing_weeks(ledger: DataFrame, weekday: int = DEFAULTS.weekday) -> DataFrame:
    """Find game days with no ledger rows between each league's first and last date.

    The window runs over distinct dates, so its size does not depend on the league's row count.
    """
    window = Window.partitionBy("league_id").orderBy("game_date")
    nights = ledger.select(*NIGHT_KEY).distinct()
    gaps = nights.select(
        "league_id",
        next_weekday("game_date", weekday).alias("first"),
        F.date_sub(F.lead("game_date").over(window), 1).alias("last"),
    ).filter(F.col("first") <= F.col("last"))
    missing_dates = F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))
    return gaps.select("league_id", F.explode(missing_dates).alias("game_date"))


def _find_header_violations(
    headers: DataFrame,
    rules: Sequence[str],
    weekday: int = DEFAULTS.weekday,
    keys: Sequence[str] = ("file_id", "league_id"),
) -> DataFrame:
    numbered = headers.withColumn("row_no", F.lit(HEADER_ROW))
    return _faults(
        numbered, [*keys, "row_no"], rules, header_conditions(headers, weekday)
    )


def _find_roster_violations(roster: DataFrame, rules: Sequence[str]) -> DataFrame:
    return _faults(roster, LINE_KEY, rules, roster_conditions()).distinct()


def _faults(
    df: DataFrame,
    keys: Sequence[str],
    rules: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row of ``keys``, ``rule`` and ``bad_value`` per rule violation."""
    rule_results = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(FIELD_RULES[rule]).alias("bad_value"),
            conditions[rule].alias("broken"),
        )
        for rule in rules
    )
    # Filter first so the scan can skip valid rows and they are never exploded.
    invalid_df = df.filter(reduce(or_, (conditions[rule] for rule in rules)))
    return (
        invalid_df.select(*keys, F.inline(F.array(*rule_results)))
        .filter("broken")
        .drop("broken")
    )
