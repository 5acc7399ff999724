"""Streaming jobs over staged headers and roster lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.config import DEFAULTS
from rollcall.functions.dates import utc_day
from rollcall.operators.audits import header_conditions
from rollcall.operators.merging import BatchKeyFilter
from rollcall.operators.sheets import HEADER_CELLS, ROSTER_COLUMNS
from rollcall.operators.skew import join_lookup
from rollcall.operators.venues import ALLOWED, flag_listed
from rollcall.schemas import LINE_KEY
from rollcall.sinks.releases import DraftRelease
from rollcall.storage import materialize
from rollcall.streaming.delivery import publish_batches


def monitor_header_violations(
    headers_df: DataFrame,
    venue_lists_df: DataFrame,
    output: str,
    weekday: int = DEFAULTS.weekday,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``daily_faults`` with header and violation counts per UTC day received.

    State is only one row per day, so late headers never need to be dropped.
    """
    violations = header_conditions(headers_df, weekday)
    grouped_by_day = flag_listed(headers_df, venue_lists_df, ALLOWED).groupBy(
        utc_day("received_at").alias("received_day")
    )
    counts_df = grouped_by_day.agg(
        F.count("*").alias("file_count"),
        F.count_if(reduce(or_, violations.values())).alias("faulty_files"),
        *(
            F.count_if(condition).alias(f"{rule}_faults")
            for rule, condition in violations.items()
        ),
    )

    def process_batch(release: DraftRelease, updates_df: DataFrame) -> None:
        release.upsert("daily_faults", updates_df, ["received_day"])

    return publish_batches(counts_df, output, process_batch, interval)


def join_headers_to_roster(
    headers_df: DataFrame,
    roster_df: DataFrame,
    output: str,
    max_hours_apart: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Join deduplicated roster lines to headers within ``max_hours_apart`` and append to ``lines``.

    Rows can arrive days out of order, and a watermark would drop them. Every row is therefore
    stored in ``arrivals``, where each micro-batch looks up existing rows for its file IDs.
    """

    def join_headers(sheets_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        is_header = F.col("row_no").isNull()
        received_micros = F.unix_micros("received_at")
        sheets_df = sheets_df.filter(is_header).select(
            "file_id", "league_id", *HEADER_CELLS, received_micros.alias("at")
        )
        lines_df = lines_df.filter(~is_header).select(
            *LINE_KEY, *ROSTER_COLUMNS, "received_at"
        )
        within_tolerance = (
            F.abs(received_micros - F.col("at")) <= max_hours_apart * 3600 * 10**6
        )
        joined_df = lines_df.join(sheets_df, "file_id").filter(within_tolerance)
        return joined_df.select(*LINE_KEY, "league_id", *HEADER_CELLS, *ROSTER_COLUMNS)

    def process_batch(release: DraftRelease, batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        existing_df = batch_df.limit(0)
        if "arrivals" in release.datasets:
            new_df = materialize(new_df)
            existing_df = materialize(
                release.read("arrivals", BatchKeyFilter(new_df, ["file_id"]))
            )
            new_df = join_lookup(
                new_df, existing_df.select(*LINE_KEY), LINE_KEY, "left_anti"
            )
        new_df = release.append("arrivals", new_df)
        release.append(
            "lines",
            join_headers(existing_df.union(new_df), new_df).union(
                join_headers(new_df, existing_df)
            ),
        )

    arrivals_df = headers_df.drop("file_name").unionByName(
        roster_df, allowMissingColumns=True
    )
    return publish_batches(arrivals_df, output, process_batch, interval)
