"""Snapshots of each league's season standings after every game night."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.analytics.seasons import SEASON_KEY
from rollcall.functions.dates import season_of
from rollcall.functions.participation import held, played
from rollcall.functions.ratios import percentage
from rollcall.operators.ranking import with_rank
from rollcall.operators.sizing import fits_one_task, materialize_if_large, rows_per_task
from rollcall.operators.skew import join_lookup
from rollcall.storage import COMPACT_CODEC, materialize

_PLAYER_SEASON_KEY = [*SEASON_KEY, "player"]
_COUNT_COLUMNS = ["attendance_count", "win_count"]

# Number of sorts in a task that processes whole seasons. Its row limit is divided by this factor.
_NUM_SORTS = 4
# Estimated output rows per game played, for task sizing. Players stay ranked on nights they miss.
_ROWS_PER_PLAY = 4


def standings_history(ledger: DataFrame, season_start: date) -> DataFrame:
    """Return win rate and rank after each held night for everyone who has played so far that season.

    Totals are computed only for nights on which they change, then forward-filled over the league's
    game nights until the next change. Windows and arrays contain at most one season's dates.

    For large ledgers, each season verified to be small is shuffled once, before the forward fill,
    and processed in a single task. All other seasons are partitioned by player and then by night.
    """
    held_rows = ledger.filter(held()).withColumn("season", season_of(season_start))
    wins = materialize_if_large(
        held_rows.groupBy(*SEASON_KEY, "game_date", "winner").agg(
            F.count_if(played()).alias("plays")
        )
    )
    calendar = wins.groupBy(*SEASON_KEY).agg(
        F.sort_array(F.collect_set("game_date")).alias("nights"),
        F.sum("plays").alias("plays"),
    )

    plays = held_rows.filter(played()).select(
        *_PLAYER_SEASON_KEY, "game_date", F.lit(False).alias("won")
    )
    events = plays.union(
        wins.dropna().select(*SEASON_KEY, "winner", "game_date", F.lit(True))
    )
    if fits_one_task(ledger):
        return _build_standings_distributed(events, calendar)

    calendar = materialize(calendar, COMPACT_CODEC)
    # In the worst case, every game played adds a new player to all of the season's snapshots.
    max_rows = F.col("plays") * F.size("nights")
    row_limit = max(rows_per_task(ledger) // _NUM_SORTS, 1)
    # The small-season join is not null-safe, so exclude null join keys.
    is_small = (max_rows <= row_limit) & F.col("league_id").isNotNull()
    large_seasons = materialize(calendar.filter(~is_small), COMPACT_CODEC)
    history = _build_standings_by_season(
        join_lookup(events, large_seasons, SEASON_KEY, "left_anti"),
        calendar.filter(is_small),
        row_limit,
    )
    if large_seasons.isEmpty():
        return history
    return history.union(
        _build_standings_distributed(
            join_lookup(events, large_seasons, SEASON_KEY, "left_semi"), large_seasons
        )
    )


def _build_standings_distributed(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build standings for seasons of any size."""
    return _expand_and_rank_totals(
        join_lookup(_running_totals(events), calendar, SEASON_KEY), small_groups=False
    )


def _build_standings_by_season(
    events: DataFrame, calendar: DataFrame, rows_per_partition: int
) -> DataFrame:
    """Build standings for small seasons, reusing one shuffle for the join and all windows."""
    play_count = calendar.agg(F.sum("plays")).first()[0] or 0
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(play_count * _ROWS_PER_PLAY / rows_per_partition), parallelism
    )
    totals = _running_totals(events.repartition(num_partitions, *SEASON_KEY))
    with_calendar = totals.join(
        calendar.repartition(num_partitions, *SEASON_KEY), SEASON_KEY
    )
    return _expand_and_rank_totals(with_calendar, small_groups=True)


def _running_totals(events: DataFrame) -> DataFrame:
    """Compute each player's running attendance and win counts, valid ``until`` their next event."""
    return events.select(
        *_PLAYER_SEASON_KEY,
        "game_date",
        F.count_if(~F.col("won")).over(_player_date_window()).alias("attendance_count"),
        F.count_if("won").over(_player_date_window()).alias("win_count"),
        F.lead("game_date").over(_player_date_window()).alias("until"),
    ).filter(F.col("attendance_count") > 0)


def _expand_and_rank_totals(totals: DataFrame, small_groups: bool) -> DataFrame:
    """Forward-fill totals over the season's ``nights`` and rank the players on each night."""
    start = F.array_position("nights", F.col("game_date"))
    end = F.coalesce(F.array_position("nights", F.col("until")), F.size("nights") + 1)
    night = F.explode(F.slice("nights", start.cast("int"), (end - start).cast("int")))
    snapshots = totals.select(
        *SEASON_KEY, night.alias("game_date"), "player", *_COUNT_COLUMNS
    )
    ranked = with_rank(
        snapshots.withColumn("win_pct", percentage("win_count", "attendance_count")),
        [*SEASON_KEY, "game_date"],
        [F.desc("win_pct"), F.desc("attendance_count"), "player"],
        small_groups=small_groups,
    )
    return ranked.withColumn(
        "previous_place", F.lag("place").over(_player_date_window())
    )


def _player_date_window() -> WindowSpec:
    return Window.partitionBy(*_PLAYER_SEASON_KEY).orderBy("game_date")
