"""Extract uploaded archives and workbooks, quarantining unreadable files instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.sizing import repartition_for_compute
from rollcall.sinks.releases import Release, new_release
from rollcall.sources.archives import CHUNK_BYTES, expand_archives
from rollcall.sources.workbooks import is_workbook_name, scan_workbooks


def extract_members(
    archives: DataFrame, output: str, chunk_bytes: int = CHUNK_BYTES
) -> Release:
    """Publish all archive members with their bytes as ``members``, and errors as ``quarantine``.

    A member too large for one row has null ``file_bytes`` and is stored as numbered ``chunks``.
    """
    member_cols = [
        "archive_id",
        "league_id",
        "archive_name",
        "member_no",
        "member_name",
    ]
    target_dataset = (
        F.when(F.col("error").isNotNull(), "quarantine")
        .when(F.col("chunk_no").isNotNull(), "chunks")
        .otherwise("members")
    )
    with new_release(archives.sparkSession, output) as release:
        release.write_split(
            expand_archives(archives, chunk_bytes=chunk_bytes),
            target_dataset,
            members=[*member_cols, "size_bytes", "sha256", "file_bytes"],
            chunks=["archive_id", "member_no", "chunk_no", "file_bytes"],
            quarantine=[*member_cols, "error"],
        )
    return release


def extract_cells(workbooks: DataFrame, output: str) -> Release:
    """Publish each ``*.xlsx`` upload's first sheet as ``cells``, and errors as ``quarantine``."""
    id_cols = ["workbook_id", "league_id"]
    files = workbooks.filter(is_workbook_name()).select(
        *id_cols, "file_name", "file_bytes"
    )
    scanned = scan_workbooks(repartition_for_compute(files, "workbook_id")).dropna(
        "all", subset=["error", "row_no"]
    )
    with new_release(workbooks.sparkSession, output) as release:
        release.write_split(
            scanned,
            F.when(F.col("error").isNull(), "cells").otherwise("quarantine"),
            cells=[*id_cols, "row_no", "col_no", "kind", "cell_value"],
            quarantine=[*id_cols, "file_name", "error"],
        )
    return release
