"""Stage workbooks by parsing file bytes into headers and roster lines for validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.concurrency import run_concurrently
from rollcall.operators.audits import find_field_violations
from rollcall.operators.sheets import extract_game_headers, roster_rows
from rollcall.operators.sizing import repartition_for_compute
from rollcall.operators.staging import HEADER_ROW
from rollcall.sources.workbooks import scan_archived_workbooks, scan_workbooks
from rollcall.storage import materialize


@dataclass(frozen=True)
class StagedBatch:
    """The headers and rosters of readable files, plus one violation per unreadable file."""

    headers: DataFrame
    roster: DataFrame
    unreadable: DataFrame

    def faults(self, venue_lists: DataFrame, weekday: int) -> DataFrame:
        """Return the violations for all unreadable files and invalid fields."""
        field_violations = find_field_violations(
            self.headers, self.roster, venue_lists, weekday
        )
        return field_violations.unionByName(self.unreadable, allowMissingColumns=True)


def stage_workbooks(files: DataFrame) -> StagedBatch:
    """Stage workbooks from rows of ``league_id``, ``file_id``, ``file_name`` and ``file_bytes``.

    Each workbook is parsed once. Any extra columns in ``files`` are passed through to the headers.
    """
    return _stage(
        scan_workbooks(repartition_for_compute(files, "file_id")),
        files.drop("file_bytes").columns,
    )


def stage_archives(archives: DataFrame) -> StagedBatch:
    """Stage the weekly workbooks of all archives.

    Member names can repeat, so ``file_id`` is a struct of league, archive and member number. An
    unreadable archive is staged as a single file with no content, named after the archive.
    """
    files = archives.select("archive_id", "league_id", "archive_name", "file_bytes")
    id_columns = {
        "file_id": F.struct("league_id", "archive_id", "member_no"),
        "file_name": F.coalesce("member_name", "archive_name"),
    }
    cells = scan_archived_workbooks(
        repartition_for_compute(files, "archive_id")
    ).withColumns(id_columns)
    unused_columns = ["archive_id", "archive_name", "member_no", "member_name"]
    batch = _stage(cells.drop(*unused_columns), ["league_id", *id_columns])
    rule = F.when(F.col("file_id.member_no").isNull(), "archive").otherwise(
        F.col("rule")
    )
    return StagedBatch(
        batch.headers, batch.roster, batch.unreadable.withColumn("rule", rule)
    )


def _stage(scanned_cells: DataFrame, file_columns: Sequence[str]) -> StagedBatch:
    cells = materialize(scanned_cells)
    readable = cells.filter(F.col("error").isNull())
    headers, roster = run_concurrently(
        cells.sparkSession,
        lambda: materialize(extract_game_headers(readable, file_columns)),
        lambda: materialize(roster_rows(readable, ["file_id"])),
    )
    unreadable = cells.filter(F.col("error").isNotNull()).select(
        "league_id",
        "file_id",
        "file_name",
        F.lit(HEADER_ROW).alias("row_no"),
        F.lit("workbook").alias("rule"),
    )
    return StagedBatch(headers, roster, unreadable)
