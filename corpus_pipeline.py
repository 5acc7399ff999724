"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Null text is treated
as empty, nulls in other columns pass through, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import drop_contaminated, find_leaks
from rollcall.llm.frames import (
    LOW_RESOURCE_SETTINGS,
    materialize_with_small_batches,
    working_tables,
)
from rollcall.llm.jaccard_join import drop_near_duplicates
from rollcall.llm.mixing import apply_mix
from rollcall.llm.quality_classifier import keep_good_documents
from rollcall.llm.queries import (
    production_mix,
    quality_model,
    read_corpus_table,
    write_and_verify_tokens,
)
from rollcall.llm.stages import Stage, publish_stages
from rollcall.plans.common import output_folder
from rollcall.session import cluster_session, create_local_session, settings_changed
from rollcall.sinks.releases import Release
from rollcall.storage import Location

_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5, or all if none appear in ``labels``."""
    model = quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return materialize_with_small_batches(keep_good_documents(docs, model))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source mix, emitting each row 0, 1 or 2 times with its original ID."""
    return apply_mix(docs, production_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token IDs, then read back and summarize each one."""
    return write_and_verify_tokens(docs, output_folder(spark, output, "corpus"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to ``output``, by default a new folder under ``spark.checkpoint.dir``.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with settings_changed(
        spark, LOW_RESOURCE_SETTINGS
    ), working_tables() as persist_result:
        for _, stage in transform_stages:
            with working_tables() as persist_stage_output:
                docs = persist_stage_output(stage(spark, docs, sf_dir))
        return persist_result(write_stage(spark, docs, sf_dir, output))


def publish(spark: SparkSession, sf_dir: str, output: str) -> Release:
    """Run the same stages as :func:`run`, saving each result so an interrupted run can resume.

    The release contains one dataset per stage and a ``tokens`` folder with the token files. An
    existing ``output`` is rejected if its input tables had different paths or sizes.
    """

    def bind_stage(stage: Callable[..., DataFrame]) -> Stage:
        if stage is write_tokens:
            return lambda docs, draft: stage(
                spark, docs, sf_dir, draft.add_folder("tokens")
            )
        return lambda docs, _: stage(spark, docs, sf_dir)

    tables = (Location(spark, sf_dir) / f"{name}.parquet" for name in _TABLES)
    fingerprint = ", ".join(f"{table.uri} ({table.size()} bytes)" for table in tables)
    stages = [(name, bind_stage(stage)) for name, stage in STAGES]
    return publish_stages(
        read_corpus_table(spark, sf_dir, "documents"), stages, fingerprint, output
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Convert documents to token files. Rerun the same command to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    add_arg = parser.add_argument
    add_arg(
        "--tables", required=True, metavar="FOLDER", help=f"holds {', '.join(_TABLES)}"
    )
    add_arg(
        "--output", required=True, metavar="FOLDER", help="where to publish the stages"
    )
    add_arg("--local", type=int, metavar="CORES", help="run on this machine")
    args = parser.parse_args(argv)
    spark = create_local_session(args.local) if args.local else cluster_session()
    release = publish(spark, args.tables, args.output)
    for name, row_count in release.marks["rows"].items():
        print(f"{name}: {row_count} rows")
    print(f"Token files: {release.folder('tokens')}")


if __name__ == "__main__":
    main()
