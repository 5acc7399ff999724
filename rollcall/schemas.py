"""Schemas and key columns of the input tables."""

TABLE_SCHEMAS = {
    "zip_archives": (
        "archive_id BIGINT, league_id BIGINT, archive_name STRING, uploaded_at TIMESTAMP, "
        "file_bytes BINARY"
    ),
    "workbook_files": (
        "workbook_id BIGINT, league_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, "
        "file_bytes BINARY"
    ),
    "sheet_cells": (
        "sheet_id BIGINT, league_id BIGINT, row_no INT, col_no INT, kind STRING, cell_value STRING"
    ),
    "staged_headers": (
        "file_id BIGINT, league_id BIGINT, file_name STRING, venue STRING, game_date STRING, "
        "game_on STRING, winner STRING, received_at TIMESTAMP"
    ),
    "staged_roster": (
        "file_id BIGINT, row_no INT, player STRING, attend STRING, eat STRING, "
        "received_at TIMESTAMP"
    ),
    "game_ledger": (
        "league_id BIGINT, game_date DATE, venue STRING, game_on BOOLEAN, player STRING, "
        "attend BOOLEAN, eat BOOLEAN, winner STRING, loaded_at TIMESTAMP"
    ),
    "leagues": (
        "league_id BIGINT, league_name STRING, first_anchor STRING, second_anchor STRING, "
        "featured_venue STRING"
    ),
    "venue_lists": "league_id BIGINT, list_name STRING, venue STRING",
    "name_aliases": "alias_id BIGINT, league_id BIGINT, old_name STRING, new_name STRING",
    "member_profiles": (
        "member_id BIGINT, league_id BIGINT, player STRING, car STRING, horsepower INT, "
        "distance_miles DECIMAL(5,1), divorce_count INT, home_area STRING"
    ),
    "report_periods": "period_id BIGINT, period_name STRING, start_date DATE, end_date DATE",
}

LEDGER_COLUMNS = [
    "league_id",
    "game_date",
    "venue",
    "game_on",
    "player",
    "attend",
    "eat",
    "winner",
]

# Unique key of the ledger.
LEDGER_KEY = ["league_id", "game_date", "player"]

# Player names are unique only within a league.
PLAYER_KEY = ["league_id", "player"]

# A league can hold multiple games per night, distinguished by venue and winner (both nullable).
NIGHT_KEY = ["league_id", "game_date"]
GAME_KEY = [*NIGHT_KEY, "venue", "winner"]

# Partition columns for leaderboard ranking.
LEADERBOARD_KEY = ["league_id", "timeframe"]

# Deduplication key for roster rows.
LINE_KEY = ["file_id", "row_no"]
