"""Consolidate aliases and manually entered profiles into one record per person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import date_bitmap_position
from rollcall.functions.participation import played
from rollcall.functions.text import strip_name
from rollcall.operators.aliases import rename
from rollcall.operators.sizing import materialize_if_large
from rollcall.operators.skew import with_group_totals
from rollcall.schemas import PLAYER_KEY

PROFILE_COLUMNS = [
    "member_id",
    "car",
    "horsepower",
    "distance_miles",
    "divorce_count",
    "home_area",
]


def validate_profiles(members: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Trim profile names, resolve aliases and flag rejected profiles with a ``reason``.

    The reason is ``nameless``, or ``superseded`` if the same person has a higher ``member_id``.
    """
    trimmed = members.withColumns(
        {"typed_player": F.col("player"), "player": strip_name("player")}
    )
    profiles = with_group_totals(
        materialize_if_large(rename(trimmed, alias_lookup, ["player"])),
        PLAYER_KEY,
        latest=F.max("member_id"),
        profile_count=F.count("*"),
    )
    reason = F.when(F.col("player").isNull(), "nameless").when(
        F.col("member_id") < F.col("latest"), "superseded"
    )
    return profiles.withColumn("reason", reason).drop("latest")


def member_directory(
    ledger: DataFrame, alias_lookup: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return everyone in the ledger or :func:`validate_profiles` output, with a match status."""
    status = (
        F.when(F.col("member_id").isNull(), "no_profile")
        .when(F.col("first_listed").isNull(), "never_listed")
        .otherwise("matched")
    )
    count_cols = ["name_count", "clash_count", "attendance_count"]
    people = _aggregate_player_records(ledger, alias_lookup).join(
        profiles.filter("reason IS NULL"), PLAYER_KEY, "full"
    )
    return people.fillna(0, [*count_cols, "profile_count"]).select(
        *PLAYER_KEY,
        status.alias("status"),
        *count_cols,
        "first_listed",
        "last_listed",
        "profile_count",
        *PROFILE_COLUMNS,
    )


def _aggregate_player_records(ledger: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Aggregate names and dates per player, using date bitmaps to resolve aliases on fewer rows."""
    block, bit = date_bitmap_position("game_date")
    name_bitmaps = ledger.groupBy(*PLAYER_KEY, block.alias("block")).agg(
        F.bit_or(bit).alias("listed"),
        F.bit_or(F.when(played(), bit)).alias("played"),
        F.min("game_date").alias("first_listed"),
        F.max("game_date").alias("last_listed"),
    )
    date_range_aggs = [
        F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"),
    ]
    resolved = rename(
        name_bitmaps.withColumn("spelling", F.col("player")), alias_lookup, ["player"]
    )
    block_totals = resolved.groupBy(*PLAYER_KEY, "block").agg(
        F.collect_list("spelling").alias("names"),
        F.bit_count(_overlapping_bits(F.collect_list("listed"))).alias("clashes"),
        F.bit_count(F.bit_or("played")).alias("games"),
        *date_range_aggs,
    )
    return block_totals.groupBy(*PLAYER_KEY).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("names"))))
        .cast("long")
        .alias("name_count"),
        F.sum("clashes").alias("clash_count"),
        F.sum("games").alias("attendance_count"),
        *date_range_aggs,
    )


def _overlapping_bits(masks: Column) -> Column:
    """Return the bits that are set in at least two masks."""

    def merge_mask(acc: Column, mask: Column) -> Column:
        return F.array(
            acc[0].bitwiseOR(mask), acc[1].bitwiseOR(acc[0].bitwiseAND(mask))
        )

    return F.aggregate(masks, F.lit([0, 0]).cast("array<long>"), merge_mask)[1]
