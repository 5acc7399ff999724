"""Run pipeline stages sequentially, checkpointing each so that an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollcall.llm.frames import LOW_RESOURCE_SETTINGS
from rollcall.session import settings_changed
from rollcall.sinks.releases import (
    DraftRelease,
    Release,
    get_latest_release,
    new_release,
)
from rollcall.storage import temporary_steps

Stage = Callable[[DataFrame, DraftRelease], DataFrame]


def publish_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], origin: str, output: str
) -> Release:
    """Publish each stage's result as a dataset named after the stage, and pass it to the next.

    Stages already published in ``output`` are read instead of recomputed. ``origin`` identifies the
    input, and an existing release built from a different one raises ``FileExistsError``. Per-stage
    row counts are recorded in the release's ``marks``.
    """
    spark = docs.sparkSession
    release = get_latest_release(spark, output)
    if release.number > 0 and release.marks.get("origin") != origin:
        raise FileExistsError(
            f"{release.output.uri} holds what was not made of {origin}"
        )
    for name, stage in stages:
        if name not in release.datasets:
            with (
                new_release(spark, output, carry_over=True) as release,
                temporary_steps(),
                settings_changed(spark, LOW_RESOURCE_SETTINGS),
            ):
                n_rows = release.write(name, stage(docs, release)).count()
                row_counts = release.marks.get("rows", {}) | {name: n_rows}
                release.marks.update(origin=origin, rows=row_counts)
        docs = release.read(name)
    return release
