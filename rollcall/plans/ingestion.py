"""Queries over uploaded archives, workbooks and their cells."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.jobs import archive_load, delivery, extraction
from rollcall.operators import sheets
from rollcall.plans.common import output_folder
from rollcall.sources import archives
from rollcall.sources.folders import read_archive_folder
from rollcall.sources.tables import read_table, read_tables


def archive_expand(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract every archive into a table and list each member file with its size and SHA-256."""
    release = extraction.extract_members(
        read_table(spark, tables, "zip_archives"),
        output_folder(spark, output, "archive_expand"),
    )
    members = release.read("members")
    return members.select(
        "archive_id", "league_id", "member_name", "size_bytes", "sha256"
    )


def duplicate_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate workbook names in each league's archives and report whether copies differ."""
    return archives.duplicate_workbooks(read_table(spark, tables, "zip_archives"))


def workbook_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract cells from each workbook's first sheet and quarantine unreadable workbooks."""
    release = extraction.extract_cells(
        read_table(spark, tables, "workbook_files"),
        output_folder(spark, output, "workbook_scan"),
    )
    return release.read("cells")


def game_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the raw venue, date, game-on flag and winner from each sheet."""
    return sheets.extract_game_headers(read_table(spark, tables, "sheet_cells")).drop(
        "date_kind"
    )


GAME_HEADERS_SQL = """
SELECT sheet_id, league_id,
       max(cell_value) FILTER (row_no = 1 AND col_no = 2) AS venue,
       max(cell_value) FILTER (row_no = 1 AND col_no = 4) AS game_date,
       max(cell_value) FILTER (row_no = 2 AND col_no = 2) AS game_on,
       max(cell_value) FILTER (row_no = 2 AND col_no = 7) AS winner
FROM sheet_cells GROUP BY ALL
"""


def roster_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each sheet's roster rows, keeping blank rows so validation can flag them."""
    return sheets.roster_rows(read_table(spark, tables, "sheet_cells"))


ROSTER_ROWS_SQL = """
WITH lines AS (
  SELECT sheet_id, league_id, unnest(range(min(row_no) + 3, max(row_no) + 1))::INT AS row_no
  FROM sheet_cells WHERE cell_value IS NOT NULL GROUP BY sheet_id, league_id)
SELECT sheet_id, league_id, row_no,
       max(cell_value) FILTER (col_no = 1) AS player,
       max(cell_value) FILTER (col_no = 2) AS attend,
       max(cell_value) FILTER (col_no = 3) AS eat
FROM lines LEFT JOIN sheet_cells USING (sheet_id, league_id, row_no) GROUP BY ALL
"""


def archive_validation(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    zip_folder: str | None = None,
) -> DataFrame:
    """Report all unreadable files and invalid cells in the archives without loading them."""
    release = archive_load.validate_archives(
        _read_archives(spark, tables, zip_folder),
        read_table(spark, tables, "venue_lists"),
        output_folder(spark, output, "archive_validation"),
        settings,
    )
    return release.read("faults")


def archives_to_ledger(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    zip_folder: str | None = None,
) -> DataFrame:
    """Load archives into a typed ledger with aliases applied, rejecting leagues with violations."""
    release = archive_load.load_archives(
        _read_archives(spark, tables, zip_folder),
        *read_tables(spark, tables, "venue_lists", "name_aliases"),
        output_folder(spark, output, "archives_to_ledger"),
        settings,
    )
    return release.read("ledger")


def archives_to_report_set(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    zip_folder: str | None = None,
    file_format: str = "parquet",
    with_workbooks: bool = False,
) -> DataFrame:
    """Load the archives, publish the reports and return row counts per league and report."""
    release = archive_load.load_and_report(
        _read_archives(spark, tables, zip_folder),
        *read_tables(
            spark, tables, "venue_lists", "name_aliases", "leagues", "member_profiles"
        ),
        output_folder(spark, output, "archives_to_report_set"),
        settings,
        file_format,
        with_workbooks,
    )
    return release.read("league_manifest")


def league_delivery(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    zip_folder: str | None = None,
) -> DataFrame:
    """Process each league's archives and write a report workbook or a notice to its folder."""
    release = delivery.deliver(
        _read_archives(spark, tables, zip_folder),
        *read_tables(
            spark, tables, "venue_lists", "name_aliases", "leagues", "member_profiles"
        ),
        output_folder(spark, output, "league_delivery"),
        settings,
    )
    return release.read("deliveries")


def _read_archives(
    spark: SparkSession, tables: str, zip_folder: str | None
) -> DataFrame:
    """Read archives from ``zip_folder`` if set, otherwise from the ``zip_archives`` table."""
    if zip_folder:
        return read_archive_folder(spark, zip_folder)
    return read_table(spark, tables, "zip_archives")
