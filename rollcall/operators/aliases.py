"""Rename venues, players and winners using each league's ordered alias list.

Pairs apply once each in ascending ``alias_id``, and later pairs see the results of earlier ones:
(a, b) then (b, c) maps a to c, while (b, c) then (a, b) maps a to b. The list is flattened into
a lookup first, so the work on the ledger does not depend on the length of the list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.sizing import materialize_if_large
from rollcall.operators.skew import dispatch_by_league_size, join_lookup
from rollcall.schemas import LEDGER_KEY
from rollcall.storage import materialize

NAME_COLUMNS = ("venue", "player", "winner")

# Alias lists with up to this many pairs are resolved in a single array expression.
SHORT_LIST_THRESHOLD = 500

# Alias ids are unique, so partitioning by id block bounds the size of each window partition.
_IDS_PER_BLOCK = 2**20


def resolve_aliases(
    aliases: DataFrame, short_list: int = SHORT_LIST_THRESHOLD
) -> DataFrame:
    """Return the ``final_name`` and ``hops`` (pairs applied) per league and ``old_name``."""
    return dispatch_by_league_size(
        aliases,
        short_list,
        small=_resolve_sequentially,
        large=_resolve_by_pointer_jumping,
    )


def rename(
    df: DataFrame,
    lookup: DataFrame,
    columns: Sequence[str] = NAME_COLUMNS,
    short_list: int = SHORT_LIST_THRESHOLD,
) -> DataFrame:
    """Replace exact matches in ``columns`` using a materialized :func:`resolve_aliases` lookup.

    Leagues with a short alias list get all their renames as one map, in a single join. Only the
    remaining leagues need one join per column.
    """
    mappings = lookup.select("league_id", "old_name", "final_name")
    if len(columns) == 1:
        return _rename_by_joins(df, mappings, columns)
    alias_counts = mappings.groupBy("league_id").count()
    large_leagues = materialize_if_large(
        alias_counts.filter(F.col("count") > short_list).select("league_id")
    )
    if large_leagues.isEmpty():
        return _rename_by_map(df, mappings, columns)
    map_inputs, join_inputs = (
        [input_df.join(large_leagues, "league_id", how) for input_df in (df, mappings)]
        for how in ("left_anti", "left_semi")
    )
    renamed = _rename_by_map(*map_inputs, columns).unionByName(
        _rename_by_joins(*join_inputs, columns)
    )
    return renamed.select(*df.columns)


def find_key_collisions(ledger: DataFrame) -> DataFrame:
    """Return duplicate ledger keys with their count ``n``, e.g. after a rename merges players."""
    return (
        ledger.groupBy(*LEDGER_KEY).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )


def _rename_by_map(
    df: DataFrame, mappings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    entries = F.collect_list(F.struct("old_name", "final_name"))
    league_maps = mappings.groupBy("league_id").agg(
        F.map_from_entries(entries).alias("renames")
    )
    rename_exprs = {
        c: F.coalesce(F.try_element_at("renames", F.col(c)), c) for c in columns
    }
    return (
        join_lookup(df, league_maps, ["league_id"], "left")
        .withColumns(rename_exprs)
        .drop("renames")
    )


def _rename_by_joins(
    df: DataFrame, mappings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        lookup = mappings.withColumnRenamed("old_name", column)
        joined = join_lookup(df, lookup, ["league_id", column], "left")
        df = joined.withColumn(column, F.coalesce("final_name", column)).drop(
            "final_name"
        )
    return df


def _resolve_sequentially(aliases: DataFrame) -> DataFrame:
    """Resolve each old name by applying its league's alias pairs in order."""

    def apply_pair(acc: Column, pair: Column) -> Column:
        updated = F.struct(
            pair.new_name.alias("final_name"), (acc.hops + 1).alias("hops")
        )
        return F.when(acc.final_name == pair.old_name, updated).otherwise(acc)

    pairs = F.sort_array(F.collect_list(F.struct("alias_id", "old_name", "new_name")))
    alias_lists = aliases.groupBy("league_id").agg(pairs.alias("pairs"))
    old_names = alias_lists.withColumn(
        "old_name", F.explode(F.array_distinct("pairs.old_name"))
    )
    initial = F.struct(
        F.col("old_name").alias("final_name"), F.lit(0).cast("long").alias("hops")
    )
    resolved = old_names.withColumn("end", F.aggregate("pairs", initial, apply_pair))
    return resolved.select("league_id", "old_name", "end.*")


def _resolve_by_pointer_jumping(aliases: DataFrame) -> DataFrame:
    """Link each pair to the next applicable pair, then resolve the chains by pointer jumping.

    Links only point to higher ids, so there are no cycles, and a chain of n pairs takes log2(n)
    iterations.
    """
    chains = materialize(_link_pairs(aliases).withColumn("hops", F.lit(1).cast("long")))
    while not chains.filter(F.col("next_id").isNotNull()).isEmpty():
        chains = materialize(_jump_pointers(chains))
    first_pair = F.min_by(F.struct("final_name", "hops"), "alias_id")
    resolved = chains.groupBy("league_id", "old_name").agg(first_pair.alias("end"))
    return resolved.select("league_id", "old_name", "end.*")


def _link_pairs(aliases: DataFrame) -> DataFrame:
    """Set each pair's ``next_id`` to the first later pair that renames its result."""
    pair_columns = ["league_id", "alias_id", "old_name"]
    sources = aliases.select(
        *pair_columns, F.col("old_name").alias("name"), F.col("alias_id").alias("taker")
    )
    targets = aliases.select(
        *pair_columns, F.col("new_name").alias("name"), F.lit(None).alias("taker")
    )
    name_refs = sources.unionByName(targets).withColumn(
        "block", F.expr(f"alias_id div {_IDS_PER_BLOCK}")
    )

    name_key = ["league_id", "name"]
    block_key = ["league_id", "name", "block"]
    block_min_ids = name_refs.groupBy(*block_key).agg(F.min("taker").alias("taker"))
    cross_block_links = block_min_ids.select(
        *block_key, _next_matching_id(name_key, "block").alias("in_later_block")
    )
    in_block_links = name_refs.withColumn(
        "in_block", _next_matching_id(block_key, "alias_id")
    )
    linked = in_block_links.filter(F.col("taker").isNull()).join(
        cross_block_links, block_key
    )
    next_id = F.coalesce("in_block", "in_later_block")
    return linked.select(
        *pair_columns, F.col("name").alias("final_name"), next_id.alias("next_id")
    )


def _next_matching_id(partition_by: Sequence[str], order_by: str) -> Column:
    """Return the minimum ``taker`` among the partition's rows with a greater ``order_by`` value."""
    window = Window.partitionBy(*partition_by).orderBy(
        F.desc(order_by), F.desc_nulls_first("taker")
    )
    return F.min("taker").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that its ``next_id`` points to."""
    joined = chains.alias("head").join(
        chains.alias("tail"), F.col("head.next_id") == F.col("tail.alias_id")
    )
    extended = joined.select(
        "head.league_id",
        "head.alias_id",
        "head.old_name",
        "tail.final_name",
        "tail.next_id",
        (F.col("head.hops") + F.col("tail.hops")).alias("hops"),
    )
    return chains.filter(F.col("next_id").isNull()).unionByName(extended)
