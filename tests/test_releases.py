"""Tests for atomic multi-dataset releases and intermediate data in the shared folder."""

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rollcall.concurrency import run_concurrently
from rollcall.sinks import releases
from rollcall.sinks.releases import get_latest_release, new_release
from rollcall.storage import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    temporary_steps,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.stops import stopped


def publish_test_release(spark, output, num_rows):
    with new_release(spark, output) as release:
        release.write_all({"a": spark.range(num_rows), "b": spark.range(num_rows)})


def get_row_counts(release):
    return {name: release.read(name).count() for name in release.datasets}


def test_readers_see_previous_release_until_commit(spark, output):
    publish_test_release(spark, output, 1)
    previous_release = get_latest_release(spark, output)
    with new_release(spark, output) as draft:
        draft.write("a", spark.range(2))
        assert get_row_counts(get_latest_release(spark, output)) == {"a": 1, "b": 1}
    assert get_row_counts(get_latest_release(spark, output)) == {"a": 2}
    assert get_row_counts(previous_release) == {"a": 1, "b": 1}


def test_failed_run_cleans_up_only_its_own_files(spark, output):
    publish_test_release(spark, output, 1)
    (Path(output) / "notes.txt").write_text("not ours")
    paths_before = set(Path(output).rglob("*"))
    failing_df = spark.range(1).select(
        F.raise_error("bad row").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="bad row"), new_release(
        spark, output
    ) as release:
        release.write_all({"a": spark.range(2), "b": failing_df})
    assert set(Path(output).rglob("*")) == paths_before


def test_restart_ignores_orphaned_files_from_killed_run(spark, output):
    with stopped():
        publish_test_release(spark, output, 5)
    assert get_latest_release(spark, output).datasets == {}
    publish_test_release(spark, output, 2)
    release = get_latest_release(spark, output)
    assert get_row_counts(release) == {"a": 2, "b": 2}
    (orphaned_run,) = release.unused_runs()
    assert not release.paths("a")[0].startswith(orphaned_run)


def test_concurrent_runs_publish_only_first_commit(spark, output):
    with pytest.raises(FileExistsError), new_release(spark, output) as stale_draft:
        stale_draft.write("a", spark.range(9))
        publish_test_release(spark, output, 1)
    assert get_row_counts(get_latest_release(spark, output)) == {"a": 1, "b": 1}


def test_compaction_preserves_upserts_and_appends(spark, output, monkeypatch):
    monkeypatch.setattr(releases, "MAX_PARTS", 2)
    latest_by_key, appended_rows = {}, []
    for step, keys in enumerate(
        [["a", "b", None], ["b", "b"], [None, "c"], ["a"], ["b"]]
    ):
        rows = [(key, step) for key in keys]
        appended_rows += rows
        latest_by_key |= {key: [(key, step)] * keys.count(key) for key in keys}
        changes_df = spark.createDataFrame(rows, "key STRING, step INT")
        with new_release(spark, output, carry_over=True) as draft:
            draft.upsert("current", changes_df, ["key"])
            draft.append("log", changes_df)
        release = get_latest_release(spark, output)
        assert collect_sorted_rows(release.read("current")) == sort_rows(
            sum(latest_by_key.values(), [])
        )
        assert collect_sorted_rows(release.read("log")) == sort_rows(appended_rows)
        assert len(release.paths("current")) <= 2


def test_compaction_does_not_rewrite_large_part(spark, output, monkeypatch):
    monkeypatch.setattr(releases, "MAX_PARTS", 3)
    for step, num_rows in enumerate([50_000, 3, 2, 4, 1]):
        with new_release(spark, output, carry_over=True) as draft:
            draft.upsert(
                "table", spark.range(num_rows).withColumn("step", F.lit(step)), ["id"]
            )
        assert "/0000000001-" in draft.paths("table")[0]
    assert len(draft.paths("table")) == 3
    assert collect_sorted_rows(draft.read("table").groupBy("step").count()) == [
        (0, 49_996),
        (3, 3),
        (4, 1),
    ]


def test_csv_round_trip_preserves_special_characters(spark, output):
    fragments = ["", *' ,"\\\n\r\t\x00#\ufeff', "é\U0001f3b2", "null"]
    texts = [None, *map("".join, product(fragments, repeat=3))]
    rows = [(text, date(2018, 9, 3), Decimal("0.5"), text, text) for text in texts]
    df = spark.createDataFrame(
        rows, "a STRING, b DATE, c DECIMAL(5,1), d STRING, e STRING"
    )
    with new_release(spark, output) as release:
        assert collect_sorted_rows(release.write("table", df, "csv")) == sort_rows(rows)


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    with patch.object(
        type(spark.conf), "get", return_value=str(tmp_path)
    ) as mock_conf_get:
        materialized_df = materialize(spark.range(3))
    mock_conf_get.assert_any_call(SHARED_FOLDER_SETTING, None)
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_job_cleans_up_only_its_own_intermediate_data(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with temporary_steps():
        scoped_dfs = [
            materialize(unscoped_df),
            *run_concurrently(spark, lambda: materialize(unscoped_df)),
        ]
        assert all(map(exists_on_disk, scoped_dfs))
    assert not any(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df)


def test_shared_folder_setting_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_unused_runs_excludes_run_with_carried_over_folder(spark, output):
    with new_release(spark, output) as first_release:
        first_release.write("numbers", spark.range(1))
        first_release.add_folder("files")
    with new_release(spark, output, carry_over=True) as second_release:
        second_release.write("numbers", spark.range(2))
    assert get_latest_release(spark, output).unused_runs() == []
