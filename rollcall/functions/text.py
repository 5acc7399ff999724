"""Column expressions for names, Yes/No flags and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Yes"
NO = "No"

# Characters trimmed from names: NUL and ASCII whitespace. Non-breaking spaces are preserved.
PADDING = "\x00\t\n\x0b\x0c\r "


def strip_name(column: str) -> Column:
    """Trim padding from a name, returning null if the result is empty."""
    return F.nullif(F.btrim(column, F.lit(PADDING)), F.lit(""))


def parse_flag(column: str) -> Column:
    """Parse an exact ``Yes`` or ``No`` as a boolean, returning null for any other value."""
    return F.when(F.col(column) == YES, True).when(F.col(column) == NO, False)


def flag_label(column: str) -> Column:
    """Format a boolean as ``Yes`` or ``No``, preserving nulls."""
    return F.when(F.col(column), YES).when(~F.col(column), NO)


def with_unit(amount: Column, unit: str) -> Column:
    """Append a unit to an amount, preserving nulls."""
    return F.concat(amount.cast("string"), F.lit(f" {unit}"))


def count_label(count: Column, singular: str, plural: str) -> Column:
    """Format a count with the singular unit if it equals 1 and the plural unit otherwise."""
    return F.when(count == 1, with_unit(count, singular)).otherwise(
        with_unit(count, plural)
    )


def duration_label(hours: Column) -> Column:
    """Format whole hours as ``2 days and 4 hours``, omitting zeros. Units are always plural."""
    parts = {"days": F.floor(hours / 24), "hours": hours % 24}
    labels = [
        F.when(amount > 0, with_unit(amount, unit)) for unit, amount in parts.items()
    ]
    return F.concat_ws(" and ", *labels)
