"""Aggregate metrics across all leagues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import Timeframes
from rollcall.functions.participation import held, played
from rollcall.operators.totals import compute_night_totals
from rollcall.operators.venues import with_venue_zone
from rollcall.schemas import PLAYER_KEY

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def overall_top_winners(
    games: DataFrame, timeframes: Timeframes, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` winners per timeframe by nights won, breaking ties by name and league.

    Spark applies the limit within each partition before the shuffle.
    """
    wins = compute_night_totals(
        games.filter(F.col("winner").isNotNull()), "winner", timeframes
    )
    rank_window = Window.partitionBy("timeframe").orderBy(
        F.desc("nights"), "winner", "league_id"
    )
    leaders = wins.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return leaders.select(
        "timeframe",
        F.col("place").cast("long"),
        "league_id",
        "winner",
        F.col("nights").alias("win_count"),
    )


def attendance_by_distance(
    ledger: DataFrame, members: DataFrame, venue_lists: DataFrame, band_miles: int = 5
) -> DataFrame:
    """Compute the attendance rate for held games by player distance band and venue zone.

    If a player has multiple profiles, the one with the highest ``member_id`` is used.
    """
    band = F.floor(F.max_by("distance_miles", "member_id") / band_miles) * band_miles
    bands = members.groupBy(*PLAYER_KEY).agg(band.cast("int").alias("band_miles"))
    venue_attendance = (
        ledger.filter(held())
        .groupBy(*PLAYER_KEY, "venue")
        .agg(F.count("*").alias("listed"), F.count_if(played()).alias("attended"))
    )
    return (
        with_venue_zone(venue_attendance, venue_lists)
        .join(bands, PLAYER_KEY, "left")
        .groupBy("band_miles", "zone")
        .agg(
            F.sum("listed").alias("listed_count"),
            F.sum("attended").alias("attendance_count"),
        )
        .withColumn(
            "attendance_rate", F.col("attendance_count") / F.col("listed_count")
        )
    )


def approx_active_players(ledger: DataFrame, window_days: int = 91) -> DataFrame:
    """Compute attendance and approximate distinct players over a rolling ``window_days`` window.

    Builds one HyperLogLog sketch per date and unions them per window to avoid shuffling players.
    """
    player_hash = F.when(played(), F.xxhash64(*PLAYER_KEY))
    daily_stats = ledger.groupBy("game_date").agg(
        F.count_if(played()).alias("plays"),
        F.hll_sketch_agg(player_hash, _SKETCH_BITS).alias("players"),
    )
    # A window overlaps at most the block of days it ends in and the previous block. Replicate each
    # date to its own block and the next so that blocks can be aggregated independently.
    block_id = F.floor(F.col("day") / window_days)
    replicated = daily_stats.withColumn("day", F.unix_date("game_date")).withColumn(
        "block", F.explode(F.array(block_id, block_id + 1))
    )
    rolling_window = (
        Window.partitionBy("block").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    rolling_totals = replicated.withColumns(
        {
            "attendance_count": F.sum("plays").over(rolling_window),
            "active_players": F.hll_sketch_estimate(
                F.hll_union_agg("players").over(rolling_window)
            ),
        }
    )
    deduplicated = rolling_totals.filter(F.col("block") == block_id)
    return deduplicated.select("game_date", "attendance_count", "active_players")


def approx_attendance_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of player attendance rates for held games, per timeframe.

    Each value is an observed rate, with a rank error of at most 0.01 percentile points.
    """
    rate = F.col("attendance_count") / F.col("listed_count")
    quantiles = F.percentile_approx(
        rate, [percentile / 100 for percentile in percentiles], 10_000
    )
    summary = (
        totals.filter(F.col("listed_count") > 0)
        .groupBy("timeframe")
        .agg(F.count("*").alias("player_count"), quantiles.alias("attendance_rate"))
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    exploded = summary.select(
        "timeframe",
        "player_count",
        F.inline(F.arrays_zip("percentile", "attendance_rate")),
    )
    return exploded.select("timeframe", "percentile", "player_count", "attendance_rate")
