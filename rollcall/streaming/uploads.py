"""Incrementally update a ledger from a stream of workbook uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.config import DEFAULTS
from rollcall.operators.batches import stage_workbooks
from rollcall.operators.merging import BatchKeyFilter
from rollcall.operators.staging import build_ledger
from rollcall.operators.verdicts import find_duplicate_lines
from rollcall.schemas import LEDGER_COLUMNS
from rollcall.sinks.releases import DraftRelease, Release
from rollcall.sources.workbooks import is_workbook_name
from rollcall.storage import materialize
from rollcall.streaming.delivery import publish_batches

# Uploads with the same league and file name are versions of the same sheet.
_SHEET_KEY = ["league_id", "file_name"]


def ingest_workbooks(
    uploads_df: DataFrame,
    venue_lists_df: DataFrame,
    output: str,
    weekday: int = DEFAULTS.weekday,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the rows of each sheet's latest valid upload, regardless of arrival order.

    Invalid uploads never replace existing rows; their violations go to ``quarantine``. Each
    micro-batch looks up its sheets in ``versions``, which has one row per sheet, and never scans
    the stored ledger. Read the result with :func:`read_uploaded_ledger`.
    """

    def process_batch(release: DraftRelease, files_df: DataFrame) -> None:
        staged = stage_workbooks(files_df.withColumnRenamed("workbook_id", "file_id"))
        ledger_df = build_ledger(staged.headers, staged.roster, "file_name")
        violations_df = staged.faults(venue_lists_df, weekday).unionByName(
            find_duplicate_lines(ledger_df, "file_id")
        )
        invalid_df = release.append("quarantine", violations_df).select("file_id")
        latest_df = _get_latest_uploads(
            release, staged.headers.join(invalid_df, "file_id", "left_anti")
        )
        latest_df = release.upsert("versions", latest_df, _SHEET_KEY)
        # Left join so an upload with no roster keeps a placeholder row that replaces the old rows.
        sheets_df = latest_df.join(ledger_df.drop(*_SHEET_KEY), "file_id", "left")
        release.upsert("sheets", sheets_df, _SHEET_KEY)

    return publish_batches(
        uploads_df.filter(is_workbook_name()), output, process_batch, interval
    )


def read_uploaded_ledger(release: Release) -> DataFrame:
    """Read the ledger from :func:`ingest_workbooks`, with ``workbook_id`` and ``row_no`` first."""
    lines_df = release.read("sheets").filter(F.col("row_no").isNotNull())
    return lines_df.select(
        F.col("file_id").alias("workbook_id"), "row_no", *LEDGER_COLUMNS
    )


def _get_latest_uploads(release: Release, valid_df: DataFrame) -> DataFrame:
    """Return each sheet's latest upload in the batch, if it is newer than any stored version."""
    latest_version = F.max(F.struct("uploaded_at", "file_id"))
    latest_df = valid_df.groupBy(*_SHEET_KEY).agg(latest_version.alias("version"))
    if "versions" in release.datasets:
        latest_df = materialize(latest_df)
        versions_df = release.read("versions", BatchKeyFilter(latest_df, _SHEET_KEY))
        stored_df = versions_df.select(
            *_SHEET_KEY, F.struct("uploaded_at", "file_id").alias("stored")
        )
        latest_df = latest_df.join(stored_df, _SHEET_KEY, "left").filter(
            F.col("stored").isNull() | (F.col("stored") < F.col("version"))
        )
    return latest_df.select(*_SHEET_KEY, "version.*")
