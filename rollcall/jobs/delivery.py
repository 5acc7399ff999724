"""Deliver each league's workbook and load status to a fixed path.

``<output>/<league_id>/output.xlsx`` is the workbook from the league's last successful load, and
``status.txt`` in the same folder holds its latest load status. Each file is replaced atomically.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.archive_load import build_loaded_league_reports, write_ledger
from rollcall.jobs.league_workbooks import write_workbooks
from rollcall.operators.verdicts import member_name
from rollcall.sinks.releases import Release, new_release
from rollcall.storage import temporary_steps
from rollcall.task_files import create_file


@temporary_steps()
def deliver(
    archives: DataFrame,
    venue_lists: DataFrame,
    aliases: DataFrame,
    leagues: DataFrame,
    members: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Load the archives, write each league's files and publish the outcomes as ``deliveries``.

    A league's status is ``rejected`` (with its first violation), ``published``, or ``empty`` if its
    archives contain no roster lines. Workbooks are only written for published leagues.
    """
    with new_release(archives.sparkSession, output) as release:
        ledger = write_ledger(release, archives, venue_lists, aliases, settings)
        reports = build_loaded_league_reports(
            ledger, leagues, venue_lists, members, settings
        )
        folder = release.output.uri
        release.write(
            "workbooks", write_workbooks(reports, folder, "{league_id}/output")
        )
        outcomes = _build_load_outcomes(
            archives, ledger, release.read("rejected_leagues")
        )
        release.write("deliveries", outcomes).foreachPartition(
            partial(_write_status_files, folder)
        )
    return release


def _build_load_outcomes(
    archives: DataFrame, ledger: DataFrame, rejected: DataFrame
) -> DataFrame:
    status = (
        F.when(F.col("rule").isNotNull(), "rejected")
        .when(F.col("count").isNotNull(), "published")
        .otherwise("empty")
    )
    violation_cols = [
        "file_id.archive_id",
        member_name(),
        "row_no",
        "rule",
        "bad_value",
        "message",
    ]
    ledger_rows = F.zeroifnull("count").alias("ledger_rows")
    return (
        archives.select("league_id")
        .distinct()
        .join(ledger.groupBy("league_id").count(), "league_id", "left")
        .join(rejected, "league_id", "left")
        .select("league_id", status.alias("status"), ledger_rows, *violation_cols)
    )


def _write_status_files(folder: str, outcomes: Iterator[Row]) -> None:
    for outcome in outcomes:
        detail = outcome.message or f"roster lines loaded: {outcome.ledger_rows}"
        with create_file(f"{folder}/{outcome.league_id}/status.txt") as status_file:
            status_file.write(f"{outcome.status}\n{detail}\n".encode())
