"""Extract the header and roster lines from the cells of each weekly sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The layout of a weekly sheet. Header fields are at (row, column): B1, D1, B2 and G2. The roster
# fills columns A to C and starts three rows below the first used row.
HEADER_CELLS = {
    "venue": (1, 2),
    "game_date": (1, 4),
    "game_on": (2, 2),
    "winner": (2, 7),
}
ROSTER_COLUMNS = {"player": 1, "attend": 2, "eat": 3}
ROSTER_OFFSET = 3

SHEET_KEY = ("sheet_id", "league_id")

_ROWS_PER_BLOCK = 10_000


def extract_game_headers(
    cells: DataFrame, keys: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return one row per sheet with its four header fields as unvalidated strings.

    ``date_kind`` is the date cell's type, which distinguishes real dates from date-like text.
    """
    field_exprs = {
        field: F.when(_is_cell_of(field), F.col("cell_value")) for field in HEADER_CELLS
    }
    field_exprs["date_kind"] = F.when(_is_cell_of("game_date"), F.col("kind"))
    # Aggregating strings needs a sort, so first use a hash-based distinct to reduce each sheet to
    # at most five rows.
    deduplicated = cells.withColumns(field_exprs).select(*keys, *field_exprs).distinct()
    return deduplicated.groupBy(*keys).agg(
        *(F.max(field).alias(field) for field in field_exprs)
    )


def roster_rows(cells: DataFrame, keys: Sequence[str] = SHEET_KEY) -> DataFrame:
    """Return one row per roster line up to each sheet's last used row, including blank lines."""
    used_cells = cells.filter(F.col("cell_value").isNotNull())
    field_exprs = (
        F.max(F.when(F.col("col_no") == col_no, F.col("cell_value"))).alias(field)
        for field, col_no in ROSTER_COLUMNS.items()
    )
    roster_cells = used_cells.filter(F.col("col_no").isin(*ROSTER_COLUMNS.values()))
    # Add a marker row per line so that blank lines also form a group.
    markers = _roster_row_numbers(used_cells, keys).withColumn("is_line", F.lit(True))
    lines = (
        roster_cells.unionByName(markers, allowMissingColumns=True)
        .groupBy(*keys, "row_no")
        .agg(*field_exprs, F.bool_or("is_line").alias("is_line"))
    )
    return lines.filter("is_line").drop("is_line")


def _is_cell_of(field: str) -> Column:
    row_no, col_no = HEADER_CELLS[field]
    return (F.col("row_no") == row_no) & (F.col("col_no") == col_no)


def _roster_row_numbers(used_cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate roster row numbers in blocks, so an outlier cell cannot produce a huge array."""
    bounds = used_cells.groupBy(*keys).agg(
        (F.min("row_no").cast("long") + ROSTER_OFFSET).alias("top"),
        F.max("row_no").cast("long").alias("bottom"),
    )
    blocks = bounds.filter(F.col("top") <= F.col("bottom")).withColumn(
        "top", F.explode(F.sequence("top", "bottom", F.lit(_ROWS_PER_BLOCK)))
    )
    row_numbers = F.sequence(
        "top", F.least("bottom", F.col("top") + _ROWS_PER_BLOCK - 1)
    )
    return blocks.select(
        *keys, F.explode(row_numbers.cast("array<int>")).alias("row_no")
    )
