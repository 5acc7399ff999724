"""Run a named query from the command line."""

import argparse
import calendar
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date

from rollcall.config import DEFAULTS, Settings
from rollcall.plans.catalog import named_queries
from rollcall.plans.common import output_folder
from rollcall.session import cluster_session, create_local_session
from rollcall.sinks.formats import FORMATS
from rollcall.sinks.releases import (
    POINTER_FILE,
    Release,
    get_latest_release,
    new_release,
)

# CLI flags passed through to the query unchanged, keyed by query parameter name.
_QUERY_OPTIONS = {
    "zip_folder": "--zip-folder",
    "file_format": "--format",
    "with_workbooks": "--workbooks",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, then print its first rows and output paths.

    Exits with a non-zero status if an archive load finishes without loading any league.
    """
    queries = named_queries()
    parser = _build_parser(queries)
    args = vars(parser.parse_args(argv))
    name, output = args["query"], args.get("output")
    query_params = inspect.signature(queries[name]).parameters
    for parameter, flag in _QUERY_OPTIONS.items():
        if parameter in args and parameter not in query_params:
            parser.error(f"{name} does not take {flag}")
    overrides = {
        field.name: args[field.name] for field in fields(Settings) if field.name in args
    }
    options = args | {"settings": Settings(**overrides)}

    spark = (
        create_local_session(args["local"]) if "local" in args else cluster_session()
    )
    if "output" in query_params:
        output = options["output"] = output_folder(spark, output, name)
    result = queries[name](
        spark, **{key: options[key] for key in query_params if key in options}
    )
    if output and "output" not in query_params:
        with new_release(spark, output) as release:
            result = release.write(name, result)
    result.show(args["show"], truncate=False)
    if output:
        release = get_latest_release(spark, output)
        _print_paths(release)
        if "rejected_leagues" in release.datasets:
            _print_rejections(release, args["show"])
            if release.read("ledger").isEmpty():
                raise SystemExit("No league was loaded.")


def _print_paths(release: Release) -> None:
    folder = release.output.uri
    print(f"Published, as listed in {folder}/{POINTER_FILE}:\n{release.listing()}")
    if "deliveries" in release.datasets:
        print(f"Each league's output.xlsx and status.txt are in {folder}/<league_id>/")
    if unused_runs := release.unused_runs():
        print(
            "Folders of earlier runs that are no longer needed:", *unused_runs, sep="\n"
        )


def _print_rejections(release: Release, max_rows: int) -> None:
    rejected = release.read("rejected_leagues")
    print(f"Leagues rejected: {rejected.count()}")
    for league in rejected.orderBy("league_id").take(max_rows):
        print(f"league {league.league_id}: {league.message}")


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="rollcall",
        description=__doc__,
        epilog="\n".join(["queries:", *summaries]),
        argument_default=argparse.SUPPRESS,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add(
        "query",
        choices=queries,
        metavar="QUERY",
        help="one of the queries listed below",
    )
    add("--tables", required=True, metavar="FOLDER", help="where the input tables are")
    add("--output", metavar="FOLDER", help="where to publish the result")
    add(
        "--zip-folder",
        metavar="FOLDER",
        help="read zip files here instead of zip_archives",
    )
    add(
        "--format",
        dest="file_format",
        choices=FORMATS,
        help="file format of a report set",
    )
    add(
        "--workbooks",
        dest="with_workbooks",
        action="store_true",
        help="also write a spreadsheet file per league",
    )
    add(
        "--season-start",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help=f"first day of the current year (default {DEFAULTS.season_start})",
    )
    add(
        "--weekday",
        type=_parse_weekday,
        metavar="NAME",
        help="the game day (default thursday)",
    )
    add(
        "--hours-per-game",
        type=int,
        metavar="N",
        help=f"default {DEFAULTS.hours_per_game}",
    )
    add(
        "--reject-missing-weeks",
        action="store_true",
        help="reject a league that lacks a week",
    )
    add("--local", type=int, metavar="CORES", help="run on this machine")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default 20)",
    )
    return parser


def _parse_weekday(name: str) -> int:
    try:
        return int(calendar.Day[name.upper()])
    except KeyError:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not the name of a weekday"
        ) from None
