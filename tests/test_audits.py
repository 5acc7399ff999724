"""Tests that each change to a valid sheet produces exactly the expected violation."""

import calendar

import pytest

from rollcall.operators.audits import check_unique, check_weekday, find_field_violations
from rollcall.operators.staging import build_ledger
from rollcall.operators.verdicts import find_first_violation, find_duplicate_lines
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_dataframe

VALID_HEADER = {
    "venue": "Home",
    "game_date": "2018-09-13",
    "game_on": "Yes",
    "winner": "Ann",
}
VALID_ROSTER_ROW = {"player": "Ann", "attend": "Yes", "eat": "No"}


def create_batch(spark, *file_overrides):
    """Stage one file per set of overrides to the valid sheet; names sort in reverse ID order."""
    headers, roster = [], []
    for file_id, overrides in enumerate(file_overrides):
        sheet = VALID_HEADER | VALID_ROSTER_ROW | overrides
        headers.append(
            (
                file_id,
                1,
                f"{9 - file_id}.xlsx",
                *(sheet[field] for field in VALID_HEADER),
            )
        )
        roster += [(file_id, 4, *(sheet[field] for field in VALID_ROSTER_ROW))] * 2
    return create_dataframe(spark, "staged_headers", headers), create_dataframe(
        spark, "staged_roster", roster
    )


def get_validation_errors(spark, batch):
    venues = [(1, "allowed", "Home"), (1, "outside", "Away"), (2, "allowed", "Away")]
    return find_field_violations(*batch, create_dataframe(spark, "venue_lists", venues))


def get_first_error_message(spark, *file_overrides):
    batch = create_batch(spark, *file_overrides)
    first_violation_df = find_first_violation(
        get_validation_errors(spark, batch), check_unique(build_ledger(*batch))
    )
    (violation,) = first_violation_df.collect()
    return violation.message


@pytest.mark.parametrize(
    ("field", "value", "rule"),
    [
        ("venue", "Away", "venue"),
        ("venue", "Home ", "venue"),
        ("venue", "", "venue"),
        ("game_date", "2018-09-14", "weekday"),
        ("game_date", "2018-02-30", "date"),
        ("game_date", "2018-9-13", "date"),
        ("game_date", "2018-09-13\n", "date"),
        ("game_date", None, "date"),
        ("game_on", "yes", "game_on"),
        ("game_on", None, "game_on"),
        ("winner", " \t\x00", "winner"),
        ("winner", None, "winner"),
        ("player", " ", "player"),
        ("attend", "Maybe", "attend"),
        ("eat", "", "eat"),
    ],
)
def test_invalid_value_violates_expected_rule(spark, field, value, rule):
    violations_df = get_validation_errors(spark, create_batch(spark, {field: value}))
    assert collect_sorted_rows(violations_df, "rule", "bad_value") == [(rule, value)]


def test_valid_edge_cases_pass_validation(spark):
    batch = create_batch(
        spark,
        {"venue": None, "attend": None, "eat": None},
        {"game_on": "No"},
        {"player": "\tO'Hara\t", "winner": "\xa0"},
    )
    assert get_validation_errors(spark, batch).isEmpty()
    ledger_rows = collect_sorted_rows(
        build_ledger(*batch), "file_id", "player", "winner"
    )
    assert ledger_rows == [(0, "Ann", "Ann"), (1, "Ann", None), (2, "O'Hara", "\xa0")]


def test_game_weekday_is_configurable(spark):
    headers_df, _ = create_batch(spark, {}, {"game_date": "2018-09-14"})
    assert collect_sorted_rows(
        check_weekday(headers_df, calendar.FRIDAY), "bad_value"
    ) == [("2018-09-13",)]


def test_first_violation_is_selected_by_file_name_order(spark):
    message = get_first_error_message(
        spark, {"venue": "Away"}, {"attend": "Y", "eat": "N"}
    )
    assert message == "8.xlsx, row 4: attend must be Yes, No or blank: found 'Y'"


def test_duplicate_is_reported_when_all_fields_are_valid(spark):
    message = get_first_error_message(spark, {}, {"player": " Ann"})
    assert (
        message
        == "2018-09-13: a player is listed more than once for a date: found 'Ann'"
    )


def test_duplicate_check_flags_later_file_and_ignores_blank_players(spark):
    batch = create_batch(spark, {}, {}, {"player": None}, {"player": " "})
    duplicates_df = find_duplicate_lines(build_ledger(*batch, "file_name"))
    assert collect_sorted_rows(duplicates_df, "file_name", "bad_value") == [
        ("9.xlsx", "Ann")
    ]
