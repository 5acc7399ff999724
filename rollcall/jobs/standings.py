"""Incrementally update attendance and win standings from newly loaded ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.concurrency import run_concurrently
from rollcall.config import DEFAULTS, Timeframes
from rollcall.functions.participation import held, played
from rollcall.operators.merging import BatchKeyFilter
from rollcall.operators.timeframes import aggregate_by_timeframe
from rollcall.schemas import LEDGER_KEY, NIGHT_KEY
from rollcall.sinks.releases import Release, new_release
from rollcall.storage import materialize, temporary_steps

STANDING_KEY = ["league_id", "timeframe", "player"]
COUNT_COLUMNS = ["attendance_count", "win_count"]

_WIN_KEY = [*NIGHT_KEY, "winner"]


def get_load_watermark(ledger: DataFrame) -> int:
    """Return the maximum ``loaded_at`` in epoch microseconds, or 0 for an empty ledger."""
    return ledger.agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0


@temporary_steps()
def refresh_standings(
    ledger: DataFrame,
    output: str,
    through: int | None = None,
    timeframes: Timeframes = DEFAULTS.timeframes,
) -> Release:
    """Update the ``standings`` in ``output`` with the rows loaded since the last refresh.

    ``through`` is the inclusive load-time watermark and defaults to :func:`get_load_watermark`.
    It is published with the standings, so repeated or restarted refreshes are idempotent.
    ``counted_wins`` prevents late-arriving rows from double counting a game's win, and ``changes``
    records this refresh's updates. The ledger must be append-only, in load order. Only stored
    rows whose keys match the new rows are shuffled.
    """
    spark = ledger.sparkSession
    through = get_load_watermark(ledger) if through is None else through
    with new_release(spark, output, carry_over=True) as release:
        if release.marks.setdefault(
            "timeframes", _format_timeframes(timeframes)
        ) != _format_timeframes(timeframes):
            raise ValueError(
                f"the standings in {output} were counted in other timeframes"
            )
        watermark = release.marks.get("loaded_through")
        new_rows = ledger.filter(
            held() & (F.col("loaded_at") <= F.timestamp_micros(F.lit(through)))
        )
        if watermark is not None:
            new_rows = new_rows.filter(
                F.col("loaded_at") > F.timestamp_micros(F.lit(watermark))
            )

        new_wins = (
            new_rows.filter(F.col("winner").isNotNull()).select(*_WIN_KEY).distinct()
        )
        new_wins = materialize(new_wins.sortWithinPartitions("game_date"))
        if watermark is not None:
            counted_wins = release.read(
                "counted_wins", BatchKeyFilter(new_wins, _WIN_KEY)
            )
            new_wins = materialize(new_wins.join(counted_wins, _WIN_KEY, "left_anti"))

        deltas = _compute_deltas(new_rows, new_wins, timeframes)
        previous_standings = deltas.limit(0)
        if watermark is not None:
            deltas = materialize(deltas)
            previous_standings = release.read(
                "standings", BatchKeyFilter(deltas, STANDING_KEY)
            )
        changes = release.write("changes", _apply_deltas(previous_standings, deltas))
        updated_standings = changes.select(*STANDING_KEY, *COUNT_COLUMNS)
        run_concurrently(
            spark,
            lambda: release.upsert("standings", updated_standings, STANDING_KEY),
            lambda: release.append("counted_wins", new_wins),
        )
        release.marks["loaded_through"] = (
            through if watermark is None else max(watermark, through)
        )
    return release


def _format_timeframes(timeframes: Timeframes) -> list[str]:
    return [
        f"{timeframe.label}: {timeframe.start} to {timeframe.end}"
        for timeframe in timeframes
    ]


def _compute_deltas(
    new_rows: DataFrame, new_wins: DataFrame, timeframes: Timeframes
) -> DataFrame:
    """Compute the attendance and win increments for each affected standing."""
    attendance = new_rows.filter(played()).select(
        *LEDGER_KEY, F.lit(False).alias("is_win")
    )
    wins = new_wins.select(
        *NIGHT_KEY, F.col("winner").alias("player"), F.lit(True).alias("is_win")
    )
    deltas = aggregate_by_timeframe(
        attendance.unionByName(wins),
        ["player"],
        timeframes,
        attendance_count=lambda in_timeframe: F.count_if(
            in_timeframe & ~F.col("is_win")
        ),
        win_count=lambda in_timeframe: F.count_if(in_timeframe & F.col("is_win")),
    )
    return deltas.filter(F.greatest(*COUNT_COLUMNS) > 0)


def _apply_deltas(standings: DataFrame, deltas: DataFrame) -> DataFrame:
    old_counts = standings.withColumnsRenamed(
        {column: f"old_{column}" for column in COUNT_COLUMNS}
    )
    count_cols = []
    for column in COUNT_COLUMNS:
        old_count = F.zeroifnull(f"old_{column}")
        count_cols += [
            old_count.alias(f"old_{column}"),
            (old_count + F.col(column)).alias(column),
        ]
    return deltas.join(old_counts, STANDING_KEY, "left").select(
        *STANDING_KEY, *count_cols
    )
