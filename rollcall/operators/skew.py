"""Joins and per-group operations that handle data skewed towards one league, night or game."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.sizing import fits_one_task, materialize_if_large

Transform = Callable[[DataFrame], DataFrame]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup with one row per key.

    Adaptive execution only splits a skewed partition if both sides come directly from a shuffle,
    which is not the case for an aggregate joined on its grouping keys. Null-safe equality joins on
    derived keys, which forces that shuffle on the lookup. It also makes null keys match.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in lookup_keys.items()
    ]
    return rows.join(lookup.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    small_groups: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add the named group-level aggregates to every row.

    A window processes each group in one task, so it is only used if the caller guarantees
    ``small_groups`` or the whole input fits one task. Otherwise the totals are computed with
    partial aggregation and joined back, which reads ``rows`` twice.
    """
    if small_groups or fits_one_task(rows):
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    group_totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(rows, group_totals, keys)


def dispatch_by_league_size(
    rows: DataFrame,
    threshold: int,
    small: Transform,
    large: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small`` to leagues whose size is at most ``threshold`` and ``large`` to the rest.

    Both transforms must produce the same result. ``small`` may process a league in one task to
    save shuffles; ``large`` must not, and is only called if a league exceeds the threshold. A
    league's size is its row count, or its ``count`` in ``sizes``. ``rows`` is read more than once,
    so it should be a materialized table or a filter of one.
    """
    if sizes is None:
        sizes = rows.groupBy("league_id").count()
    large_leagues = materialize_if_large(
        sizes.filter(F.col("count") > threshold).select("league_id")
    )
    if large_leagues.isEmpty():
        return small(rows)
    small_result = small(rows.join(large_leagues, "league_id", "left_anti"))
    return small_result.unionByName(
        large(rows.join(large_leagues, "league_id", "left_semi"))
    )
