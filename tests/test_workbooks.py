"""Tests for extracting cells from workbooks."""

import io
import tracemalloc

from hypothesis import settings

from rollcall.plans.ingestion import workbook_scan
from rollcall.sinks.releases import get_latest_release
from tests.support import brute_force
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.tables import read_table_dicts
from tests.support.workbooks import workbook

SHEET_PATH = "xl/worksheets/sheet2.xml"


def test_scan_extracts_cells_and_quarantines_unreadable_workbooks(
    spark, tables, output
):
    expected_cells, unreadable_keys = [], []
    for upload in read_table_dicts(tables, "workbook_files"):
        if upload["file_name"].endswith(".xlsx"):
            key = upload["workbook_id"], upload["league_id"]
            sheet = brute_force.read_first_worksheet(upload["file_bytes"])
            unreadable_keys += [key] if sheet is None else []
            expected_cells += [
                (*key, *address, *cell) for address, cell in (sheet or {}).items()
            ]

    assert collect_sorted_rows(workbook_scan(spark, tables, output)) == sort_rows(
        expected_cells
    )
    quarantine_df = get_latest_release(spark, output).read("quarantine")
    assert collect_sorted_rows(quarantine_df, "workbook_id", "league_id") == sort_rows(
        unreadable_keys
    )


def build_large_workbook(num_rows, last_row_xml=""):
    cells_xml = "".join(f"<c><v>{n}</v></c>" for n in range(5))
    return workbook(f"<row>{cells_xml}</row>" * num_rows + last_row_xml)
