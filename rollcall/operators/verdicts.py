"""Summarize a batch's validation violations per league and per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.audits import VIOLATION_COLUMNS, FIELD_RULES, RULES
from rollcall.operators.skew import with_group_totals
from rollcall.operators.staging import HEADER_ROW
from rollcall.schemas import LEDGER_KEY, NIGHT_KEY


def find_first_violation(violations: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each league's first blocking violation with a ``message``; omit valid leagues.

    File-level violations take precedence, ordered by file name, file ID, row and rule. They are
    followed by ``duplicates``, the output of ``check_unique``.
    """
    duplicate_violations = _to_ledger_violations(duplicates, "duplicate", "player")
    candidates = violations.unionByName(duplicate_violations, allowMissingColumns=True)
    return _select_first_violation(
        candidates, F.col("file_name").isNull(), F.col("file_name")
    )


def find_first_archive_violation(
    violations: DataFrame, duplicates: DataFrame, gaps: DataFrame | None = None
) -> DataFrame:
    """Like :func:`find_first_violation`, but for archives; duplicates also report their file.

    Unreadable archives take precedence, then other ``violations``, then ``duplicates`` from
    :func:`find_duplicate_lines`, and finally ``gaps``. Pass ``gaps`` only if missing weeks should
    block the load.
    """
    candidates = violations.unionByName(duplicates).withColumn(
        "game_date", F.lit(None).cast("date")
    )
    if gaps is not None:
        gap_violations = _to_ledger_violations(gaps, "missing_week", "game_date")
        candidates = candidates.unionByName(gap_violations, allowMissingColumns=True)
    priority = F.array_position(F.lit(["duplicate", "missing_week"]), F.col("rule"))
    return _select_first_violation(candidates, priority, member_name())


def member_name() -> Column:
    """Return the archive member name for a violation, or null if the archive is unreadable."""
    return F.when(F.col("rule") != "archive", F.col("file_name")).alias("member_name")


def league_quality(headers: DataFrame, violations: DataFrame) -> DataFrame:
    """Count total files, invalid files and violations by rule for each league."""
    count_cols = {rule: f"{rule}_faults" for rule in FIELD_RULES}
    per_file = violations.groupBy("file_id").agg(
        F.lit(True).alias("faulty"),
        *(
            F.count_if(F.col("rule") == rule).alias(name)
            for rule, name in count_cols.items()
        ),
    )
    files = headers.select("league_id", "file_id").join(per_file, "file_id", "left")
    return files.groupBy("league_id").agg(
        F.count("*").alias("file_count"),
        F.count("faulty").alias("faulty_files"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols.values()),
    )


def find_duplicate_lines(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return a ``duplicate`` violation for each typed row that repeats an earlier ledger key.

    Rows are ordered by file name, file ID and row number. Columns in ``extra_keys`` narrow the
    comparison, for example to a single file.
    """
    position = F.struct("file_name", "file_id", "row_no")
    with_first = with_group_totals(
        df, [*LEDGER_KEY, *extra_keys], first=F.min(position)
    )
    duplicates = with_first.filter(
        F.col("player").isNotNull() & (position > F.col("first"))
    )
    violations = duplicates.withColumns(
        {"rule": F.lit("duplicate"), "bad_value": F.col("player")}
    )
    return violations.select(*VIOLATION_COLUMNS)


def collect_rejection_reasons(violations: DataFrame) -> DataFrame:
    """Collect the distinct rules each file violates into a sorted ``reasons`` array."""
    return violations.groupBy("file_id").agg(
        F.sort_array(F.collect_set("rule")).alias("reasons")
    )


def _select_first_violation(
    candidates: DataFrame, priority: Column, name: Column
) -> DataFrame:
    sort_key = F.struct(
        priority.alias("stage"),
        name.alias("name"),
        "file_id",
        "row_no",
        F.array_position(F.lit(list(RULES)), F.col("rule")).alias("rule_no"),
        "game_date",
        "bad_value",
        "rule",
        "file_name",
    )
    earliest = candidates.groupBy("league_id").agg(F.min(sort_key).alias("fault"))
    return earliest.select("league_id", "fault.*").select(
        *VIOLATION_COLUMNS, _format_violation_message()
    )


def _to_ledger_violations(findings: DataFrame, rule: str, value_col: str) -> DataFrame:
    bad_value = F.col(value_col).cast("string").alias("bad_value")
    return findings.select(*NIGHT_KEY, F.lit(rule).alias("rule"), bad_value)


def _format_violation_message() -> Column:
    """For example ``week.xlsx, row 7: eat must be Yes, No or blank: found 'Y'``."""
    row_label = F.when(F.col("row_no") != HEADER_ROW, F.concat(F.lit("row "), "row_no"))
    location = F.concat_ws(
        ", ", "file_name", row_label, F.col("game_date").cast("string")
    )
    rule_messages = F.map_from_arrays(F.lit(list(RULES)), F.lit(list(RULES.values())))
    value_label = F.concat(F.lit("found '"), "bad_value", F.lit("'"))
    return F.concat_ws(": ", location, rule_messages[F.col("rule")], value_label).alias(
        "message"
    )
