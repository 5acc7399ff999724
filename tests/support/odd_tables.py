"""Generate edge-case tables that still satisfy key and required-column constraints.

All data is synthetic, including the deliberately corrupted files and text.
"""

import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support.workbooks import build_weekly_workbook, build_zip

LEAGUE_IDS = [1, 2, 3, -4, 2**40]

# Near-duplicates, names that need escaping, and pairs whose UTF-16 and code point orders differ.
NAMES = [
    *["Ann", "ann", "Anne", "An", "Ann\xa0", "Änn", "O'Hara", 'Bo "B", Jr\\', "<&>"],
    *["～", "\U0001f3b2", "x" * 255, "two\nlines"],
]
STORED_NAMES = [*NAMES, "", " Ann ", "a\r\nb", "nul\x00", "null", "#1"]
PADDED_NAMES = [" Ann", "Anne\t\r\n", "\x00An\x0b", "\x0c", "", None]
VENUES = NAMES[:5]

# Thursdays, plus dates on either side of season and timeframe boundaries.
THURSDAYS = [date(2018, 8, 23) + timedelta(weeks=week) for week in range(9)]
GAME_DATES = [
    *THURSDAYS,
    *[date(2016, 2, 29), date(2017, 9, 12), date(2017, 9, 13), date(2018, 9, 12)],
    *[date(2018, 11, 21), date(2018, 11, 22), date(2019, 9, 13), date(2020, 1, 2)],
]
INVALID_DATES = [
    *[
        None,
        "",
        "2018-02-30",
        "2018-9-13",
        " 2018-09-13",
        "2018-09-13\n",
        "2018-09-13T00",
    ],
    *["2018-09-14", "09/13/2018", "0000-01-06", "２０１８-09-13"],
]
INVALID_FLAGS = ["yes", "", " No", "Maybe"]
BASE_TIMESTAMP = datetime(2020, 1, 6, 12, tzinfo=UTC)


class RandomDataGenerator(random.Random):
    def mostly(self, common_values, rare_values, rare_probability=0.1):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def moment(self, days):
        """Return a random timestamp on or near a 12-hour step, so ties and day boundaries are common."""
        jitter = timedelta(microseconds=self.mostly([0], [-1, 1], 0.3))
        return BASE_TIMESTAMP + timedelta(hours=12 * self.randrange(2 * days)) + jitter

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    return {
        "game_ledger": list(ledger(rng)),
        "staged_headers": list(headers(rng)),
        "staged_roster": rng.with_copies(list(roster(rng))),
        "sheet_cells": rng.with_copies(list(cells(rng))),
        "zip_archives": list(generate_archives(rng)),
        "workbook_files": list(generate_uploads(rng)),
        "name_aliases": list(generate_aliases(rng)),
        "member_profiles": list(members(rng)),
        "venue_lists": rng.with_copies(list(venue_lists(rng))),
        "leagues": [
            (1, "First", "Ann", "\U0001f3b2", "Anne"),
            (2, None, None, "Nobody", None),
            (-4, "Fourth", "An", "An", "ann"),
            (10, "Tenth", "Ann", "An", "Ann"),
            (99, "Idle", "Ann", None, "Ann"),
        ],
        "report_periods": [
            (1, "Always", None, None),
            (2, "Twin", date(2018, 9, 13), None),
            (3, "Twin", None, date(2018, 9, 13)),
            (4, "Empty", date(2018, 9, 13), date(2018, 9, 13)),
            (5, "Reversed", date(2019, 1, 1), date(2017, 1, 1)),
            (6, "Ages", date(1700, 1, 1), date(2500, 1, 1)),
            (7, "Long ago", date(1700, 1, 1), date(1969, 12, 20)),
        ],
    }


def ledger(rng):
    flags = [True, True, True, False, None]
    for league_id in LEAGUE_IDS:
        for game_date in rng.sample(GAME_DATES, 14):
            games = [
                (
                    rng.mostly(VENUES, [None, ""], 0.3),
                    rng.random() < 0.85,
                    rng.mostly(NAMES[:3], [None, None, "Guest", *STORED_NAMES], 0.3),
                )
                for _ in range(rng.choice([1, 1, 2, 3]))
            ]
            players = [
                *rng.sample(NAMES[:4], 3),
                *rng.sample(STORED_NAMES, rng.randrange(6)),
            ]
            for player in dict.fromkeys(players):
                venue, game_on, winner = rng.choice(games)
                player_flags = rng.choice(flags), rng.choice(flags)
                yield league_id, game_date, venue, game_on, player, *player_flags, winner, rng.moment(
                    10
                )
    yield 6, THURSDAYS[
        0
    ], None, False, "Only cancelled", True, True, None, BASE_TIMESTAMP
    yield 7, date(1969, 12, 18), None, True, "Alone", True, None, None, BASE_TIMESTAMP
    yield 7, date(1970, 1, 9), None, True, "Alone", True, None, "Alone", BASE_TIMESTAMP


def headers(rng):
    for file_id in range(120):
        yield (
            file_id,
            rng.choice([*LEAGUE_IDS, *range(10, 22)]),
            rng.choice(["a.xlsx", "B.xlsx", "～.xlsx", "\U0001f3b2.xlsx"]),
            rng.mostly([*VENUES, None], [" Ann", "", "Elsewhere"], 0.05),
            rng.mostly(
                [game_date.isoformat() for game_date in THURSDAYS[:4]],
                INVALID_DATES,
                0.15,
            ),
            rng.mostly(["Yes", "Yes", "No"], [*INVALID_FLAGS, None], 0.05),
            rng.mostly(NAMES[:2], PADDED_NAMES, 0.15),
            rng.moment(3),
        )


def roster(rng):
    for file_id in range(125):
        for row_no in range(4, 4 + rng.randrange(4)):
            flags = (
                rng.mostly(["Yes", "No", None], INVALID_FLAGS, 0.04) for _ in range(2)
            )
            yield file_id, row_no, rng.mostly(
                NAMES[:8], PADDED_NAMES
            ), *flags, rng.moment(3)


def cells(rng):
    for sheet_id in range(30):
        league_id = rng.choice(LEAGUE_IDS)
        first_row = rng.mostly([1], [2, 5], 0.3)
        for row_no in range(first_row, first_row + rng.randrange(1, 9)):
            for col_no in rng.sample(range(1, 9), rng.randrange(5)):
                value = rng.mostly(STORED_NAMES, [None], 0.3)
                yield sheet_id, league_id, row_no, col_no, (
                    "blank" if value is None else "text"
                ), value
    yield 30, 1, 9, 9, "blank", None
    yield 31, 1, 1, 1, "text", "A note far below follows"
    yield 31, 1, 20_010, 30, "number", "1"


def sheet(rng, game_date):
    """Generate a weekly workbook that is occasionally invalid or corrupt."""
    roster_rows = [
        (
            rng.mostly([player, f" {player}\t"], [None, " ", 7], 0.02),
            rng.mostly(["Yes", "Yes", "No", None], ["yes", 1], 0.01),
            rng.mostly(["Yes", "No", None], ["No "], 0.01),
        )
        for player in rng.sample([*NAMES, "Ann"], rng.randrange(5))
    ]
    content = build_weekly_workbook(
        rng.mostly([*VENUES, None], ["Elsewhere"], 0.03),
        rng.mostly(
            [game_date],
            [game_date + timedelta(1), game_date.isoformat(), 43356, None],
            0.06,
        ),
        rng.mostly(["Yes", "Yes", "No"], ["yes", None], 0.03),
        rng.mostly(["Ann", " An "], [None, " "], 0.05),
        roster_rows,
        first_row=rng.mostly([1], [2], 0.02),
    )
    return rng.mostly(
        [content], [b"", content[:-30], build_zip([("notes.txt", "notes")])], 0.04
    )


def generate_archives(rng):
    ignored_entries = [
        ("old/", b""),
        ("old/week.xlsx", b"junk"),
        ("WEEK.XLSX", b"junk"),
        ("é.txt", b""),
    ]
    for league_id in range(10, 40):
        workbooks = [
            (f"{game_date}.xlsx", sheet(rng, game_date))
            for game_date in rng.sample(THURSDAYS, 3)
        ]
        duplicates = rng.mostly(
            [[]],
            [workbooks[:1], workbooks[2:], [(workbooks[2][0], workbooks[0][1])]],
            0.2,
        )
        for archive_index, entries in enumerate(
            [workbooks[:2] + ignored_entries, workbooks[2:] + duplicates]
        ):
            content = build_zip(
                entries, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
            )
            content = rng.mostly([content], [b"", content[:-40], build_zip([])], 0.1)
            yield 2 * league_id + archive_index, league_id, "weeks.zip", BASE_TIMESTAMP, content


def generate_uploads(rng):
    file_names = [f"week {week}.xlsx" for week in range(6)]
    for workbook_id in range(70):
        file_name = rng.mostly(file_names, ["week 1.XLSX", "week 1.xlsx.bak"])
        content = sheet(rng, rng.choice(THURSDAYS))
        yield workbook_id, rng.choice(LEAGUE_IDS[:3]), file_name, rng.moment(2), content


def generate_aliases(rng):
    for alias_id in rng.sample(range(-100, 100), 70):
        league_id = rng.mostly(LEAGUE_IDS[:3], range(10, 40), 0.5)
        yield alias_id, league_id, rng.choice(NAMES[:7]), rng.choice(
            [*NAMES[:7], "Renamed"]
        )


def members(rng):
    for member_id in range(150):
        yield (
            member_id,
            rng.mostly(LEAGUE_IDS, range(10, 40), 0.4),
            rng.mostly(NAMES[:5], [None, *STORED_NAMES], 0.5),
            rng.choice([None, "Van", "Van, red"]),
            rng.choice([None, 0, 100, 100, 2**31 - 1]),
            rng.choice(
                [None, *map(Decimal, ["0.0", "0.6", "-0.1", "4.9", "5.0", "1234.5"])]
            ),
            rng.choice([None, 0, 1, 2, -1, 2**31 - 1]),
            rng.choice([None, "North", "north", "North ", ""]),
        )


def venue_lists(rng):
    for league_id in [*LEAGUE_IDS[:4], *range(10, 39)]:
        for venue in [*VENUES, None]:
            yield league_id, "allowed", venue
        for venue in rng.sample([*VENUES, None, "Elsewhere"], rng.randrange(4)):
            yield league_id, "outside", venue
