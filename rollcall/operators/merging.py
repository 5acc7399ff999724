"""Compare a batch with existing rows by key, at a cost that scales with the batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.sieve import prefilter_by_keys
from rollcall.operators.skew import join_lookup
from rollcall.schemas import LEDGER_COLUMNS, LEDGER_KEY

# Broadcast a batch's keys if it has at most this many rows.
SMALL_BATCH_THRESHOLD = 1_000_000

_VALUE_COLUMNS = [column for column in LEDGER_COLUMNS if column not in LEDGER_KEY]


def get_latest_per_key(df: DataFrame) -> DataFrame:
    """Return the latest typed row per ledger key, ordered by ``received_at``, file and row.

    Spark keeps only each task's latest row per key before the shuffle, so a frequently re-sent key
    does not cause skew. ``received_at`` is renamed to ``loaded_at``.
    """
    newest_first = Window.partitionBy(*LEDGER_KEY).orderBy(
        F.desc("received_at"), F.desc("file_id"), F.desc("row_no")
    )
    latest = df.withColumn("age", F.row_number().over(newest_first)).filter(
        F.col("age") == 1
    )
    return latest.select(*LEDGER_COLUMNS, F.col("received_at").alias("loaded_at"))


class BatchKeyFilter:
    """Filter large tables by the keys of a much smaller batch, which should be materialized.

    The key range is pushed down to the scan to skip files and row groups. Small key sets are also
    broadcast, which avoids shuffling table rows that would then be dropped.
    """

    def __init__(
        self,
        batch: DataFrame,
        key: Sequence[str],
        small_batch: int = SMALL_BATCH_THRESHOLD,
    ) -> None:
        self._key, self._keys = key, batch.select(*key)
        # Collect bounds as strings, since Python cannot represent every Spark date. A key column
        # that contains nulls gets no bounds.
        ranges = {c: F.array(F.min(c), F.max(c)).cast("array<string>") for c in key}
        bounds = (
            F.when(F.count(c) == F.count("*"), min_max) for c, min_max in ranges.items()
        )
        row_count, *self._bounds = self._keys.agg(F.count("*"), *bounds).first()
        self._few = row_count <= small_batch

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a batch key."""
        keys_df = F.broadcast(self._keys) if self._few else self._keys.distinct()
        return join_lookup(self._in_range(df), keys_df, self._key, "left_semi")

    def at_least(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without a shuffle, ahead of a join on the key."""
        if self._few:
            return self(df)
        return prefilter_by_keys(self._in_range(df), self._keys, self._key)

    def _in_range(self, df: DataFrame) -> DataFrame:
        for field, bounds in zip(self._keys.schema, self._bounds):
            if bounds:
                lower, upper = (F.lit(bound).cast(field.dataType) for bound in bounds)
                df = df.filter(F.col(field.name).between(lower, upper))
        return df


def detect_changes(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Return new and changed staged rows, with an ``outcome`` of inserted or updated.

    ``staged`` must have one row per key. Unchanged rows are dropped.
    """
    old_values = existing.select(*LEDGER_KEY, F.struct(*_VALUE_COLUMNS).alias("old"))
    has_changed = F.col("old") != F.struct(*_VALUE_COLUMNS)
    outcome = F.when(F.col("old").isNull(), "inserted").when(has_changed, "updated")
    compared = staged.join(old_values, LEDGER_KEY, "left").withColumn(
        "outcome", outcome
    )
    return compared.select(*staged.columns, "outcome").dropna(subset="outcome")
