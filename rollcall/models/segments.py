"""Cluster players across all leagues into four segments by attendance, no-reply and eating rates.

Uses k-means, initialized by splitting players at the mean attendance and eating rates. Iterations
can only improve on that split, and no random seed is needed. Spark's ``KMeans`` does not accept
initial centroids, so each iteration is implemented as an aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.participation import ate, held, no_reply, played
from rollcall.schemas import PLAYER_KEY
from rollcall.storage import materialize

RATES = ["attend_rate", "no_reply_rate", "eat_rate"]
NUM_SEGMENTS = 4

# Squared distances this small are floating-point error from averaging.
_DISTANCE_EPSILON = 1e-20


def segment_players(ledger: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each listed player's three rates over held games and their ``segment`` (0 to 3).

    Stops when the next iteration would reassign at most a ``tolerance`` fraction of the players.
    Convergence is guaranteed because every reassignment reduces the within-cluster variance.
    """
    rates = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(RATES, [played(), no_reply(), ate()])
    )
    players = materialize(ledger.filter(held()).groupBy(*PLAYER_KEY).agg(*rates))
    # Rates are ratios of small counts, so there are far fewer distinct points than players.
    points = materialize(players.groupBy(*RATES).count())
    global_stats = points.agg(
        F.sum("count"), _weighted_mean("attend_rate"), _weighted_mean("eat_rate")
    )
    num_players, mean_attend, mean_eat = global_stats.first()
    high_attend = F.col("attend_rate") > mean_attend
    high_eat = F.col("eat_rate") > mean_eat
    segment = 2 * high_attend.cast("int") + high_eat.cast("int")
    centroids, _ = _update_centroids(points, segment, segment)
    while num_players:
        new_segment = _nearest_centroid(
            _reseed_empty_clusters(points, centroids)
        ).segment
        centroids, num_reassigned = _update_centroids(points, segment, new_segment)
        if num_reassigned <= tolerance * num_players:
            break
        segment = new_segment
    return players.withColumn("segment", segment)


def _weighted_mean(rate: str) -> Column:
    return F.sum(F.col(rate) * F.col("count")) / F.sum("count")


def _update_centroids(
    points: DataFrame, old_segment: Column, new_segment: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroids for ``new_segment`` and the number of players whose segment changed."""
    assigned = points.withColumns({"before": old_segment, "segment": new_segment})
    reassigned = F.when(F.col("before") != F.col("segment"), F.col("count")).otherwise(
        0
    )
    segments = assigned.groupBy("segment").agg(
        F.array(*map(_weighted_mean, RATES)).alias("centre"),
        F.sum(reassigned).alias("moved"),
    )
    rows = segments.collect()
    return {row.segment: row.centre for row in rows}, sum(row.moved for row in rows)


def _reseed_empty_clusters(
    points: DataFrame, centroids: dict[int, list[float]]
) -> dict[int, list[float]]:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    for segment in set(range(NUM_SEGMENTS)) - set(centroids):
        distance = _nearest_centroid(centroids).distance
        candidates = points.filter(distance > _DISTANCE_EPSILON).orderBy(
            distance.desc(), *RATES
        )
        if farthest := candidates.select(*RATES).first():
            centroids = centroids | {segment: list(farthest)}
    return centroids


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct of the nearest ``segment`` (lowest on ties) and its squared ``distance``."""
    candidates = []
    for segment, centroid in sorted(centroids.items()):
        distance = " + ".join(
            f"pow({rate} - {value!r}D, 2)" for rate, value in zip(RATES, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
