"""Export one workbook per league, with its reports as named sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.timeframes import timeframe_position
from rollcall.reports.report_set import ReportSet
from rollcall.sinks.releases import DraftRelease, Release, new_release
from rollcall.sinks.spreadsheets import ROWS_PER_TAB, Sheet, write_spreadsheets
from rollcall.sinks.xlsx import tab_name
from rollcall.storage import materialize, temporary_steps

# Sheet title overrides. Other titles are derived from the report name.
SHEET_TITLES = {
    "attendance_count": "Attendance",
    "host_count": "Hosts",
    "win_count": "Wins",
    "win_count_outside": "Wins Outside Home Area",
    "win_count_inside": "Wins Inside Home Area",
    "no_reply_count": "No Reply",
    "avg_players_by_venue": "Average Players",
    "games_held_share": "Games Held",
    "zone_share": "Games by Zone",
    "attribute_ranking_desc": "Horsepower",
    "attribute_ranking_asc": "Distance",
    "attribute_count_ranking": "Divorces",
    "attribute_group_totals": "Divorces by Area",
    "eat_count": "Meals",
    "co_attendance": "Exposure to First Anchor",
    "venue_exposure": "Exposure to Featured Venue",
    "co_attendance_second": "Exposure to Second Anchor",
}


@temporary_steps()
def publish_workbooks(
    reports: ReportSet, output: str, rows_per_tab: int = ROWS_PER_TAB
) -> Release:
    """Publish a report set's workbook files, with their manifest as the ``workbooks`` dataset."""
    with new_release(reports.games.sparkSession, output) as release:
        add_workbooks(release, reports, rows_per_tab)
    return release


def add_workbooks(
    release: DraftRelease, reports: ReportSet, rows_per_tab: int = ROWS_PER_TAB
) -> None:
    """Add workbook files to the release's ``xlsx`` folder and write their manifest."""
    folder = release.add_folder("xlsx")
    path_template = "{shelf:03d}/league_{league_id}"
    release.write(
        "workbooks", write_workbooks(reports, folder, path_template, rows_per_tab)
    )


def write_workbooks(
    reports: ReportSet,
    folder: str,
    path_template: str,
    rows_per_tab: int = ROWS_PER_TAB,
) -> DataFrame:
    """Export a report set with :func:`~rollcall.sinks.spreadsheets.write_spreadsheets`."""
    sizes = materialize(_estimate_max_tab_rows(reports))
    notes = _build_exposure_notes(
        reports, reports.leagues.join(sizes, "league_id", "left_semi")
    )
    sheets = [_build_sheet(reports, name, notes.get(name)) for name in reports.by_name]
    is_large = F.col("rows") > rows_per_tab
    large_leagues = sizes.filter(is_large).select("league_id")
    totals = F.sum("rows"), F.sum(F.when(is_large, F.col("rows")))
    total_rows, large_league_rows = sizes.agg(*map(F.zeroifnull, totals)).first()
    return write_spreadsheets(
        sheets,
        folder,
        path_template,
        large_leagues,
        rows_per_tab,
        total_rows,
        large_league_rows,
    )


def _estimate_max_tab_rows(reports: ReportSet) -> DataFrame:
    """Return an upper bound on ``rows`` per tab for each exported league, using stored aggregates.

    No report has more rows per timeframe than the ledger. One extra row is reserved for a note.
    """
    max_report_rows = F.col("listed_count") * len(reports.settings.timeframes)
    row_counts = reports.games.select("league_id", max_report_rows.alias("rows")).union(
        reports.members.select("league_id", F.lit(1))
    )
    return row_counts.groupBy("league_id").agg((F.sum("rows") + 1).alias("rows"))


def _build_exposure_notes(
    reports: ReportSet, leagues: DataFrame
) -> dict[str, DataFrame]:
    """Build a per-league note describing the metric in each exposure report."""
    settings = reports.settings
    anchor_event = "night played together with"
    note_specs = {
        "co_attendance": (settings.first_anchor_weight, anchor_event, "first_anchor"),
        "venue_exposure": (settings.venue_weight, "game played at", "featured_venue"),
        "co_attendance_second": (
            settings.second_anchor_weight,
            anchor_event,
            "second_anchor",
        ),
    }
    notes = {}
    for report_name, (weight, event, column) in note_specs.items():
        note = F.concat(F.lit(f"Exposure counts {weight} for every {event} "), column)
        notes[report_name] = leagues.select("league_id", note.alias("note")).dropna()
    return notes


def _build_sheet(reports: ReportSet, name: str, notes: DataFrame | None) -> Sheet:
    """Build a report's sheet with one section per timeframe, omitting ID columns.

    The raw export's timeframes overlap, so each gets its own tab to avoid double counting in sums.
    """
    report = reports.by_name[name]
    timeframes = reports.settings.timeframes
    rows = report.withColumn("section", timeframe_position(report, timeframes))
    headings = {
        column: _format_title(column)
        for column in report.columns
        if not column.endswith("_id")
    }
    if name == "raw_export":
        del headings["timeframe"]
        titles = [
            tab_name(f"Data {n} - {timeframe.label}")
            for n, timeframe in enumerate(timeframes, 1)
        ]
        return Sheet(
            titles,
            rows.withColumn("place", F.unix_date("game_date")),
            headings,
            "player",
        )
    titles = [SHEET_TITLES.get(name, _format_title(name))]
    if "place" in report.columns:
        return Sheet(titles, rows, headings, notes=notes)
    return Sheet(
        titles, rows.withColumn("place", F.lit(0)), headings, next(iter(headings))
    )


def _format_title(name: str) -> str:
    return name.replace("_", " ").title()
