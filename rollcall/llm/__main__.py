"""Apply one corpus operator to a folder of tables, and publish its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from rollcall.llm import queries
from rollcall.session import cluster_session, create_local_session
from rollcall.sinks.releases import new_release

_QUERIES = (
    queries.quality_rules,
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.source_mix,
    queries.token_counts,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and print its output paths."""
    by_name = {query.__name__: query for query in _QUERIES}
    summaries = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="rollcall.llm",
        description=__doc__,
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add(
        "query",
        choices=by_name,
        metavar="QUERY",
        help="one of the queries listed below",
    )
    add("--tables", required=True, metavar="FOLDER", help="where the input tables are")
    add("--output", required=True, metavar="FOLDER", help="where to publish the result")
    add("--local", type=int, metavar="CORES", help="run on this machine")
    args = parser.parse_args(argv)
    query = by_name[args.query]
    spark = create_local_session(args.local) if args.local else cluster_session()
    with new_release(spark, args.output, carry_over=True) as release:
        folders = [release.add_folder("tokens")] if query is queries.token_files else []
        release.write(args.query, query(spark, args.tables, *folders))
    print(release.listing(), end="")


if __name__ == "__main__":
    main()
