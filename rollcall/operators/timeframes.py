"""Tag and aggregate dated rows by timeframe. Timeframes may overlap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import Timeframes
from rollcall.functions.dates import in_timeframe

# Periods and dates are joined on a year bucket. Clamping years to this range does not affect
# results and limits an open-ended period to 100 rows.
_FIRST_BUCKET = 1970
_LAST_BUCKET = 2069


def tag_timeframes(rows: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Emit each row once per timeframe containing its ``game_date``, prepending ``timeframe``."""
    labels = F.array(
        *(F.when(in_timeframe(timeframe), timeframe.label) for timeframe in timeframes)
    )
    tagged = rows.select(F.explode(labels).alias("timeframe"), "*")
    return tagged.filter(F.col("timeframe").isNotNull())


def timeframe_position(rows: DataFrame, timeframes: Timeframes) -> Column:
    """Return the 1-based display position of ``timeframe``, or 1 if the column is absent."""
    if "timeframe" not in rows.columns:
        return F.lit(1).cast("long")
    labels = F.lit([timeframe.label for timeframe in timeframes])
    return F.array_position(labels, F.col("timeframe"))


def tag_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Tag rows like :func:`tag_timeframes`, using a periods table of any size.

    Also prepends ``period_id``. The range join is bucketed by year to avoid comparing each row
    with every period.
    """
    start_year = F.ifnull(_year_bucket("start_date"), F.lit(_FIRST_BUCKET))
    end_year = F.ifnull(_year_bucket("end_date"), F.lit(_LAST_BUCKET))
    period_years = periods.filter(start_year <= end_year).withColumn(
        "year", F.explode(F.sequence(start_year, end_year))
    )
    game_date = F.col("game_date")
    start = F.col("start_date")
    end = F.col("end_date")
    in_period = (start.isNull() | (start <= game_date)) & (
        end.isNull() | (game_date < end)
    )
    tagged = rows.join(
        period_years, (F.col("year") == _year_bucket("game_date")) & in_period
    )
    return tagged.select(
        "period_id", F.col("period_name").alias("timeframe"), *rows.columns
    )


def aggregate_by_timeframe(
    rows: DataFrame,
    keys: Sequence[str],
    timeframes: Timeframes,
    **measures: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate per league, timeframe and ``keys``.

    Each measure takes a timeframe predicate and returns an aggregate expression. All timeframes
    are computed in one aggregation and exploded into rows afterwards, so overlapping timeframes
    do not multiply the shuffled rows. Every group gets a row for every timeframe, including those
    in which it has no data.
    """
    conditions = [in_timeframe(timeframe) for timeframe in timeframes]
    aggregated = rows.groupBy("league_id", *keys).agg(
        *(
            F.array(*map(measure, conditions)).alias(name)
            for name, measure in measures.items()
        )
    )
    labels = F.posexplode(F.lit([timeframe.label for timeframe in timeframes]))
    measure_columns = (F.col(name)[F.col("position")].alias(name) for name in measures)
    return aggregated.select("*", labels.alias("position", "timeframe")).select(
        "league_id", "timeframe", *keys, *measure_columns
    )


def _year_bucket(column: str) -> Column:
    year = F.year(column)
    clamped = F.when(year < _FIRST_BUCKET, _FIRST_BUCKET).when(
        year > _LAST_BUCKET, _LAST_BUCKET
    )
    return clamped.otherwise(year)
