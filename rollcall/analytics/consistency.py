"""Data quality checks for issues that pass load validation but distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.participation import cancelled, held, played
from rollcall.operators.aliases import rename
from rollcall.operators.sizing import materialize_if_large
from rollcall.operators.totals import summarize_games
from rollcall.operators.venues import OUTSIDE
from rollcall.schemas import LEDGER_KEY, NIGHT_KEY, PLAYER_KEY
from rollcall.storage import materialize

_ANCHOR_COLUMNS = ["first_anchor", "second_anchor"]


def ledger_consistency_audit(ledger: DataFrame) -> DataFrame:
    """Return ledger inconsistencies, with one row per game night and ``finding``.

    The findings are ``mixed_status`` (both held and cancelled) and, for held games,
    ``several_venues``, ``several_winners``, ``no_winner``, ``nobody_played`` and ``winner_absent``.
    """
    games = materialize(
        summarize_games(ledger).drop(
            "listed_count", "no_count", "no_reply_count", "meal_count"
        )
    )
    venue = F.when(held(), F.col("venue"))
    winner = F.when(held(), F.col("winner"))
    checks = {
        "mixed_status": F.bool_or(held()) & F.bool_or(cancelled()),
        "several_venues": F.min(venue) < F.max(venue),
        "several_winners": F.min(winner) < F.max(winner),
        "no_winner": F.bool_or(held() & winner.isNull()),
        "nobody_played": F.sum(F.when(held(), F.col("yes_count"))) == 0,
    }
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in checks.items())
    )
    nights = games.groupBy(*NIGHT_KEY).agg(findings.alias("found"))
    header_findings = nights.select(
        *NIGHT_KEY, F.explode("found").alias("finding")
    ).dropna()
    return header_findings.unionByName(
        _find_absent_winners(ledger, games).withColumn(
            "finding", F.lit("winner_absent")
        )
    )


def alias_candidates(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find name pairs in a league that have edit distance 1 and never appear on the same night.

    The name with fewer rows is the likely misspelling. ``is_known`` indicates whether the league's
    aliases already contain the pair, in either direction.
    """
    names = materialize(
        ledger.groupBy(*PLAYER_KEY).agg(F.collect_list("game_date").alias("dates"))
    )
    pairs = _find_single_edit_pairs(names.select(*PLAYER_KEY))
    for side in ("a", "b"):
        pairs = pairs.join(
            names.toDF("league_id", side, f"{side}_dates"), ["league_id", side]
        )
    known_pairs = aliases.select(
        "league_id",
        F.least("old_name", "new_name").alias("a"),
        F.greatest("old_name", "new_name").alias("b"),
        F.lit(True).alias("known"),
    ).distinct()
    candidates = pairs.filter(~F.arrays_overlap("a_dates", "b_dates"))
    a_count = F.size("a_dates").cast("long")
    b_count = F.size("b_dates").cast("long")
    return candidates.join(known_pairs, ["league_id", "a", "b"], "left").select(
        "league_id",
        F.when(a_count >= b_count, F.col("b")).otherwise(F.col("a")).alias("rare_name"),
        F.when(a_count >= b_count, F.col("a"))
        .otherwise(F.col("b"))
        .alias("common_name"),
        F.least(a_count, b_count).alias("rare_rows"),
        F.greatest(a_count, b_count).alias("common_rows"),
        F.col("known").isNotNull().alias("is_known"),
    )


def settings_audit(
    ledger: DataFrame,
    leagues: DataFrame,
    venue_lists: DataFrame,
    alias_lookup: DataFrame,
) -> DataFrame:
    """Find unmatched or outdated names in league settings, labeled by ``finding``.

    ``never_seen``: the ledger has no such player or venue, even after applying ``alias_lookup``.
    ``renamed``: an alias changes the name, so its rows will not match once they are loaded.
    Both silently produce an empty report or assign a venue to the wrong zone.
    """
    alias_lookup = materialize_if_large(alias_lookup)
    league_settings = leagues.unpivot(
        "league_id", [*_ANCHOR_COLUMNS, "featured_venue"], "setting", "name"
    )
    outside_venues = venue_lists.filter(F.col("list_name") == OUTSIDE).select(
        "league_id",
        F.lit("outside_venue").alias("setting"),
        F.col("venue").alias("name"),
    )
    settings = league_settings.unionByName(outside_venues).dropna().distinct()

    role = F.when(F.col("setting").isin(_ANCHOR_COLUMNS), "player").otherwise("venue")
    ledger_names = ledger.unpivot(
        "league_id", ["player", "venue"], "role", "name"
    ).distinct()
    known_names = rename(
        ledger_names.withColumn("stored", F.col("name")), alias_lookup, ["name"]
    ).select("league_id", "role", F.explode(F.array("stored", "name")).alias("name"))
    unmatched = settings.withColumn("role", role).join(
        known_names, known_names.columns, "left_anti"
    )
    name_changes = alias_lookup.filter(F.col("old_name") != F.col("final_name"))
    renamed = settings.join(
        name_changes.withColumnRenamed("old_name", "name"), ["league_id", "name"]
    )
    return unmatched.select(
        *settings.columns, F.lit("never_seen").alias("finding")
    ).union(renamed.select(*settings.columns, F.lit("renamed")))


def _find_absent_winners(ledger: DataFrame, games: DataFrame) -> DataFrame:
    """Return nights with a winner who did not play in any of that night's games."""
    candidates = games.filter(
        held() & F.col("winner").isNotNull() & ~F.col("winner_attended")
    ).select(*NIGHT_KEY, F.col("winner").alias("player"))
    # Keep the small candidate set on the right side of the semi join so it can be broadcast.
    matched = (
        ledger.filter(played())
        .join(candidates, LEDGER_KEY, "left_semi")
        .select(*LEDGER_KEY)
    )
    return (
        candidates.join(matched, LEDGER_KEY, "left_anti").select(*NIGHT_KEY).distinct()
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Find each league's name pairs (``a`` < ``b``) at edit distance 1 without a cross join.

    The join key is the prefix and suffix around each character and each gap between characters.
    Two distinct names differ by a substitution if and only if they share a character key, and by
    an insertion if and only if a character key of one equals a gap key of the other.
    """
    positions = names.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("player"))).alias("position")
    ).withColumn("width", F.explode(F.lit([0, 1])))
    end = F.col("position") + F.col("width")
    join_key = F.xxhash64(
        "position", F.left("player", "position"), F.substr("player", end + 1)
    )
    name_keys = positions.filter(end <= F.length("player")).select(
        *PLAYER_KEY, "width", join_key.alias("cut")
    )
    character_keys = name_keys.filter(F.col("width") == 1).withColumnRenamed(
        "player", "other"
    )
    candidates = name_keys.join(character_keys, ["league_id", "cut"])
    # Verify the edit distance to rule out hash collisions.
    verified_pairs = candidates.filter(F.col("player") != F.col("other")).filter(
        F.levenshtein("player", "other", 1) == 1
    )
    return verified_pairs.select(
        "league_id",
        F.least("player", "other").alias("a"),
        F.greatest("player", "other").alias("b"),
    ).distinct()
