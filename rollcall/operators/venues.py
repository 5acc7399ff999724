"""Look up venues in their league's ``allowed`` and ``outside`` lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import join_lookup

ALLOWED = "allowed"
INSIDE = "inside"
OUTSIDE = "outside"


def flag_listed(df: DataFrame, venue_lists: DataFrame, list_name: str) -> DataFrame:
    """Add ``venue_listed``, which is true if the venue is on its league's ``list_name`` list.

    Null venues never match. Duplicate and null list entries are ignored.
    """
    join_keys = ["league_id", "venue"]
    listed_venues = (
        venue_lists.filter(F.col("list_name") == list_name)
        .select(*join_keys)
        .dropna()
        .distinct()
    )
    joined = join_lookup(
        df, listed_venues.withColumn("venue_listed", F.lit(True)), join_keys, "left"
    )
    return joined.select(
        *df.columns, F.col("venue_listed").isNotNull().alias("venue_listed")
    )


def with_venue_zone(df: DataFrame, venue_lists: DataFrame) -> DataFrame:
    """Add ``zone``: outside if the venue is on the league's outside list, otherwise inside."""
    zone = F.when(F.col("venue_listed"), OUTSIDE).otherwise(INSIDE)
    return flag_listed(df, venue_lists, OUTSIDE).select(*df.columns, zone.alias("zone"))


def select_games_with_zone(
    games: DataFrame, venue_lists: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns``, which must include ``venue``, plus ``zone``. May return duplicates.

    No join or shuffle is needed if :func:`with_venue_zone` has already been applied to ``games``.
    """
    if "zone" in games.columns:
        return games.select(*columns, "zone")
    return with_venue_zone(games.select(*columns).distinct(), venue_lists)
