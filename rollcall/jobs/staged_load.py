"""Audit a staged batch and load its valid files into a new or existing ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.concurrency import run_concurrently
from rollcall.config import DEFAULTS, Settings
from rollcall.operators.aliases import find_key_collisions, rename, resolve_aliases
from rollcall.operators.audits import find_field_violations
from rollcall.operators.merging import (
    BatchKeyFilter,
    detect_changes,
    get_latest_per_key,
)
from rollcall.operators.skew import join_lookup
from rollcall.operators.staging import deduplicate_lines, build_ledger
from rollcall.operators.verdicts import (
    collect_rejection_reasons,
    league_quality,
    find_duplicate_lines,
)
from rollcall.schemas import LEDGER_COLUMNS, LEDGER_KEY
from rollcall.sinks.releases import Release, get_latest_release, new_release
from rollcall.storage import materialize, temporary_steps


def audit_batch(
    headers: DataFrame,
    roster: DataFrame,
    venue_lists: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Publish a batch's field violations as ``faults``, with a ``league_quality`` summary."""
    with new_release(headers.sparkSession, output) as release:
        violations = find_field_violations(
            headers, roster, venue_lists, settings.weekday
        )
        release.write(
            "league_quality",
            league_quality(headers, release.write("faults", violations)),
        )
    return release


@temporary_steps()
def load_batch(
    headers: DataFrame,
    roster: DataFrame,
    venue_lists: DataFrame,
    aliases: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Publish a new ``ledger`` from accepted files, with aliases applied, and each ``file_status``.

    A file is ``invalid`` if any field fails validation. A valid file is a ``duplicate`` if, after
    applying aliases, it repeats a ledger key from the same file or from a valid file that sorts
    before it. In both cases the entire file is quarantined.
    """
    spark = headers.sparkSession
    violations, alias_lookup = run_concurrently(
        spark,
        lambda: materialize(
            find_field_violations(headers, roster, venue_lists, settings.weekday)
        ),
        lambda: materialize(resolve_aliases(aliases)),
    )
    valid_headers = _exclude_invalid_files(headers, violations)
    rows = materialize(
        rename(build_ledger(valid_headers, roster, "file_name"), alias_lookup)
    )
    with new_release(spark, output) as release:
        violations = release.write(
            "faults", violations.unionByName(find_duplicate_lines(rows))
        )
        release.write_all(
            {
                "ledger": _exclude_invalid_files(rows, violations).select(
                    *LEDGER_COLUMNS
                ),
                "file_status": _build_file_status(headers, roster, violations),
                **_build_quarantine(headers, roster, violations),
            }
        )
    return release


@temporary_steps()
def upsert_batch(
    ledger: DataFrame,
    headers: DataFrame,
    roster: DataFrame,
    venue_lists: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> Release:
    """Upsert a batch's valid files into the ``ledger`` in ``output`` and quarantine the rest.

    The ``ledger`` argument only seeds an ``output`` that has no ledger yet. Each merge then reads
    only the batch's keys and writes only the changed rows. See :func:`merged_ledger`.
    """
    spark = headers.sparkSession
    previous_release = get_latest_release(spark, output)
    with new_release(spark, output) as release:
        if "ledger" in previous_release.datasets:
            release.datasets["ledger"] = previous_release.datasets["ledger"]
        violations = find_field_violations(
            headers, roster, venue_lists, settings.weekday
        )
        seed_datasets = {} if "ledger" in release.datasets else {"ledger": ledger}
        violations, *_ = release.write_all({"faults": violations, **seed_datasets})

        def upsert_ledger() -> None:
            rows = build_ledger(
                _exclude_invalid_files(headers, violations), roster, "received_at"
            )
            staged = materialize(get_latest_per_key(rows))
            existing = release.read(
                "ledger", BatchKeyFilter(staged, LEDGER_KEY).at_least
            )
            changes = detect_changes(existing, staged).withColumn(
                "merged_in", F.lit(release.number)
            )
            release.upsert(
                "ledger", changes.sortWithinPartitions("game_date"), LEDGER_KEY
            )

        run_concurrently(
            spark,
            upsert_ledger,
            lambda: release.write_all(_build_quarantine(headers, roster, violations)),
        )
    return release


def merged_ledger(release: Release) -> DataFrame:
    """Return the full ledger with each row's merge ``outcome`` for this release.

    Rows marked ``unchanged`` keep their existing ``loaded_at``.
    """
    outcome = F.when(F.col("merged_in") == release.number, F.col("outcome")).otherwise(
        "unchanged"
    )
    return release.read("ledger").select(
        *LEDGER_COLUMNS, "loaded_at", outcome.alias("outcome")
    )


@temporary_steps()
def rename_ledger(ledger: DataFrame, aliases: DataFrame, output: str) -> Release:
    """Publish the ``ledger`` with aliases applied, and any resulting key ``collisions``.

    No rows are dropped; ``source_player`` holds the original player name.
    """
    alias_lookup = materialize(resolve_aliases(aliases))
    rows = ledger.select(*LEDGER_COLUMNS, F.col("player").alias("source_player"))
    with new_release(ledger.sparkSession, output) as release:
        renamed = release.write("ledger", rename(rows, alias_lookup))
        # Keys were unique before renaming, so only alias targets can collide.
        targets = alias_lookup.select(
            "league_id", F.col("final_name").alias("player")
        ).distinct()
        release.write(
            "collisions",
            find_key_collisions(renamed.join(targets, ["league_id", "player"])),
        )
    return release


def _exclude_invalid_files(df: DataFrame, violations: DataFrame) -> DataFrame:
    return join_lookup(
        df, violations.select("file_id").distinct(), ["file_id"], "left_anti"
    )


def _build_quarantine(
    headers: DataFrame, roster: DataFrame, violations: DataFrame
) -> dict[str, DataFrame]:
    """Return rejected files' staged rows and orphaned roster lines, with rejection reasons."""
    files = headers.join(collect_rejection_reasons(violations), "file_id", "left")
    file_reasons = files.select("file_id", "reasons", F.lit(True).alias("has_header"))
    reasons = F.when(F.col("has_header"), F.col("reasons")).otherwise(
        F.lit(["no_header"])
    )
    joined = join_lookup(roster.distinct(), file_reasons, ["file_id"], "left")
    lines = joined.select(*roster.columns, reasons.alias("reasons"))
    return {
        "quarantined_headers": files.filter(F.col("reasons").isNotNull()),
        "quarantined_roster": lines.filter(F.col("reasons").isNotNull()),
    }


def _build_file_status(
    headers: DataFrame, roster: DataFrame, violations: DataFrame
) -> DataFrame:
    line_counts = deduplicate_lines(roster).groupBy("file_id").count()
    files = headers.join(collect_rejection_reasons(violations), "file_id", "left").join(
        line_counts, "file_id", "left"
    )
    status = (
        F.when(F.col("reasons").isNull(), "loaded")
        .when(F.array_contains("reasons", "duplicate"), "duplicate")
        .otherwise("invalid")
    )
    return files.select(
        "file_id",
        "league_id",
        status.alias("status"),
        F.zeroifnull("count").alias("roster_rows"),
    )
