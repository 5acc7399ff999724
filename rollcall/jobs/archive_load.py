"""Load zipped weekly workbooks into the ledger and build the reports.

Loads are all-or-nothing per league, and an invalid league never blocks the others. Every run is
a full refresh from all archives, so late-arriving archives are picked up.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from rollcall.concurrency import run_concurrently
from rollcall.config import DEFAULTS, Settings
from rollcall.jobs.league_workbooks import add_workbooks
from rollcall.jobs.reporting import write_reports
from rollcall.operators.aliases import rename, resolve_aliases
from rollcall.operators.audits import missing_weeks
from rollcall.operators.batches import stage_archives
from rollcall.operators.skew import join_lookup
from rollcall.operators.staging import build_ledger
from rollcall.operators.verdicts import (
    find_first_archive_violation,
    member_name,
    find_duplicate_lines,
)
from rollcall.reports.report_set import ReportSet, build_report_set
from rollcall.schemas import LEDGER_COLUMNS
from rollcall.sinks.releases import DraftRelease, Release, new_release
from rollcall.storage import materialize, temporary_steps


@temporary_steps()
def validate_archives(
    archives: DataFrame,
    venue_lists: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Publish all file and cell violations as ``faults``, without loading the archives."""
    violations = stage_archives(archives).faults(venue_lists, settings.weekday)
    violation_report = violations.select(
        "file_id.archive_id", "league_id", member_name(), "row_no", "rule", "bad_value"
    )
    with new_release(archives.sparkSession, output) as release:
        release.write("faults", violation_report)
    return release


@temporary_steps()
def load_archives(
    archives: DataFrame,
    venue_lists: DataFrame,
    aliases: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Publish ``ledger`` and ``missing_weeks`` for valid leagues, plus ``rejected_leagues``."""
    with new_release(archives.sparkSession, output) as release:
        write_ledger(release, archives, venue_lists, aliases, settings)
    return release


@temporary_steps()
def load_and_report(
    archives: DataFrame,
    venue_lists: DataFrame,
    aliases: DataFrame,
    leagues: DataFrame,
    members: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
    with_workbooks: bool = False,
) -> Release:
    """Load archives as in :func:`load_archives`, then publish all reports for the loaded leagues.

    ``with_workbooks`` adds one workbook per loaded league to the same release.
    """
    with new_release(archives.sparkSession, output) as release:
        ledger = write_ledger(release, archives, venue_lists, aliases, settings)
        reports = build_loaded_league_reports(
            ledger, leagues, venue_lists, members, settings
        )
        write_reports(release, reports, file_format)
        if with_workbooks:
            stored_reports = {name: release.read(name) for name in reports.by_name}
            add_workbooks(release, replace(reports, by_name=stored_reports))
    return release


def build_loaded_league_reports(
    ledger: DataFrame,
    leagues: DataFrame,
    venue_lists: DataFrame,
    members: DataFrame,
    settings: Settings,
) -> ReportSet:
    """Build the report set, excluding members of leagues that have no ledger rows."""
    loaded_leagues = ledger.select("league_id").distinct()
    loaded_members = materialize(join_lookup(members, loaded_leagues, ["league_id"]))
    return build_report_set(ledger, leagues, venue_lists, loaded_members, settings)


def write_ledger(
    release: DraftRelease,
    archives: DataFrame,
    venue_lists: DataFrame,
    aliases: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Validate the archives, write the ledger for valid leagues and read it back."""
    batch, alias_lookup = run_concurrently(
        archives.sparkSession,
        lambda: stage_archives(archives),
        lambda: materialize(resolve_aliases(aliases)),
    )
    rows = materialize(
        rename(build_ledger(batch.headers, batch.roster, "file_name"), alias_lookup)
    )
    gaps = missing_weeks(rows, settings.weekday)
    first_violations = find_first_archive_violation(
        batch.faults(venue_lists, settings.weekday),
        find_duplicate_lines(rows),
        gaps if settings.reject_missing_weeks else None,
    )
    rejected = release.write("rejected_leagues", first_violations).select("league_id")
    release.write_all(
        {
            "ledger": rows.join(rejected, "league_id", "left_anti").select(
                *LEDGER_COLUMNS
            ),
            "missing_weeks": gaps.join(rejected, "league_id", "left_anti"),
        }
    )
    return release.read("ledger")
