"""Player circles: connected components of each league's graph of players who shared a game.

Each player gets an edge only to the game's ``hub``, the player whose name sorts first. This yields
the same components as connecting every pair, with only one edge per seat (a player in a game).
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.analytics.seats import SMALL_LEAGUE_THRESHOLD, seats
from rollcall.operators.skew import (
    dispatch_by_league_size,
    join_lookup,
    with_group_totals,
)
from rollcall.schemas import GAME_KEY, PLAYER_KEY
from rollcall.storage import materialize

_COMPONENT_SCHEMA = "league_id BIGINT, player STRING, circle STRING, circle_size BIGINT"


def player_circles(
    ledger: DataFrame, small_league: int = SMALL_LEAGUE_THRESHOLD
) -> DataFrame:
    """Return each participant's ``circle`` (the minimum name in their component) and its size.

    A league is processed in a single task if it has at most ``small_league`` seats or, failing
    that, at most ``small_league`` distinct edges.
    """

    def process_small_leagues(df: DataFrame) -> DataFrame:
        return _components_by_union_find(
            _build_edges(df.repartition("league_id"), small_games=True)
        )

    def process_large_leagues(df: DataFrame) -> DataFrame:
        links = materialize(_build_edges(df, small_games=False))
        return dispatch_by_league_size(
            links,
            small_league,
            _components_by_union_find,
            _components_by_star_contraction,
        )

    return dispatch_by_league_size(
        seats(ledger), small_league, process_small_leagues, process_large_leagues
    )


def _build_edges(df: DataFrame, small_games: bool) -> DataFrame:
    with_hub = with_group_totals(df, GAME_KEY, small_games, hub=F.min("player"))
    return with_hub.select(*PLAYER_KEY, "hub").distinct()


def _components_by_union_find(links: DataFrame) -> DataFrame:
    return links.groupBy("league_id").applyInArrow(_union_find, _COMPONENT_SCHEMA)


def _union_find(links: pa.Table) -> pa.Table:
    players = links["player"].to_pylist()
    hubs = links["hub"].to_pylist()
    parent = {player: player for player in players}
    size = dict.fromkeys(parent, 1)

    def find_root(player: str) -> str:
        while parent[player] != player:
            parent[player] = parent[parent[player]]
            player = parent[player]
        return player

    for player, hub in zip(players, hubs):
        min_root, max_root = sorted((find_root(player), find_root(hub)))
        if min_root != max_root:
            parent[max_root] = min_root
            size[min_root] += size[max_root]
    roots = [find_root(player) for player in parent]
    return pa.table(
        {
            "league_id": pa.repeat(links["league_id"][0], len(parent)),
            "player": list(parent),
            "circle": roots,
            "circle_size": [size[root] for root in roots],
        }
    )


def _components_by_star_contraction(seated: DataFrame) -> DataFrame:
    """Find connected components by contracting each into a star centered on its minimum name.

    Uses the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It needs few iterations even on long chains and never increases the edge count.
    """
    links = seated.filter(F.col("hub") < F.col("player"))
    while not _has_converged(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    components = (
        seated.select(*PLAYER_KEY)
        .distinct()
        .join(links, PLAYER_KEY, "left")
        .select(*PLAYER_KEY, F.coalesce("hub", "player").alias("circle"))
    )
    return with_group_totals(
        components, ["league_id", "circle"], circle_size=F.count("*")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its hub to that hub's own minimum hub, if it has one."""
    min_hubs = (
        links.groupBy(*PLAYER_KEY)
        .agg(F.min("hub"))
        .toDF("league_id", "hub", "first_hub")
    )
    with_min_hub = join_lookup(links, min_hubs, ["league_id", "hub"], "left")
    return with_min_hub.select(
        *PLAYER_KEY, F.coalesce("first_hub", "hub").alias("hub")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each player and their other hubs to the player's minimum hub."""
    source = F.when(F.col("hub") == F.col("first_hub"), F.col("player")).otherwise(
        F.col("hub")
    )
    with_min_hub = with_group_totals(links, PLAYER_KEY, first_hub=F.min("hub"))
    return (
        with_min_hub.select("league_id", source, "first_hub")
        .toDF(*links.columns)
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every player with a hub has degree 1."""
    endpoints = links.select(
        "league_id", F.posexplode(F.array("player", "hub")).alias("side", "player")
    )
    degrees = endpoints.groupBy(*PLAYER_KEY).agg(
        F.count("*").alias("links"), F.bool_or(F.col("side") == 0).alias("has_hub")
    )
    return degrees.filter(F.col("has_hub") & (F.col("links") > 1)).isEmpty()
