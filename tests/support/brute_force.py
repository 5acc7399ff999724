"""Plain Python reference ingestion jobs that read one file at a time with a different XML parser."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from operator import itemgetter
from xml.dom import minidom

from rollcall.schemas import TABLE_SCHEMAS
from tests.support.tables import read_table_dicts, read_table_tuples, write_tables

FLAG_VALUES = {"Yes": True, "No": False, None: None}


def read_archive_members(content):
    """Return a ZIP's (name, bytes) pairs, or None without a trailing end-of-central-directory record."""
    if content[-22:-18] != b"PK\x05\x06":
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    return [
        (member.filename, archive.read(member))
        for member in archive.infolist()
        if not member.is_dir()
    ]


def read_weekly_workbooks(content):
    return [
        member
        for member in read_archive_members(content) or []
        if re.fullmatch(r"[^/]*\.xlsx", member[0])
    ]


def read_worksheets(content):
    """Return {sheet name: {(row, column): (type, value)}}, or None if the file is not a workbook."""
    parts = dict(read_archive_members(content) or [])
    if "xl/workbook.xml" not in parts:
        return None

    def find_elements(path, tag):
        return (
            minidom.parseString(parts[path]).getElementsByTagName(tag)
            if path in parts
            else []
        )

    def get_attribute_map(path, tag, key_attr, value_attr):
        return {
            item.getAttribute(key_attr): item.getAttribute(value_attr)
            for item in find_elements(path, tag)
        }

    def get_text(element, tag):
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for item in matches for node in item.childNodes)

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_codes = get_attribute_map(
        "xl/styles.xml", "numFmt", "numFmtId", "formatCode"
    ) | {"14": "yyyy"}
    (styles,) = find_elements("xl/styles.xml", "cellXfs")
    is_date_style = [
        "yyyy" in format_codes.get(item.getAttribute("numFmtId"), "")
        for item in styles.childNodes
    ]
    epoch = (
        date(1904, 1, 1)
        if b'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )

    def read_cell(cell):
        raw_value = get_text(cell, "v")
        match cell.getAttribute("t"):
            case "s":
                return "text", shared_strings[int(raw_value)]
            case "inlineStr" | "str":
                return "text", raw_value or get_text(cell, "t")
            case "b":
                return "boolean", "TRUE" if raw_value == "1" else "FALSE"
            case "e":
                return "error", raw_value
        if raw_value and is_date_style[int(cell.getAttribute("s") or 0)]:
            return "date", (epoch + timedelta(int(float(raw_value)))).isoformat()
        return "number", raw_value

    def read_worksheet(path):
        cells = {}
        for row_no, row in enumerate(find_elements(path, "row"), start=1):
            for col_no, cell in enumerate(row.childNodes, start=1):
                letters = cell.getAttribute("r").rstrip("0123456789")
                column = sum(
                    (ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters))
                )
                cells[int(row.getAttribute("r") or row_no), column or col_no] = (
                    read_cell(cell)
                )
        return {address: cell for address, cell in cells.items() if cell[1]}

    targets = get_attribute_map(
        "xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )
    sheet_rel_ids = get_attribute_map("xl/workbook.xml", "sheet", "name", "r:id")
    return {
        name: read_worksheet("xl/" + targets[key].removeprefix("/xl/"))
        for name, key in sheet_rel_ids.items()
    }


def read_first_worksheet(content):
    worksheets = read_worksheets(content)
    return None if worksheets is None else next(iter(worksheets.values()))


def trim_name(name):
    return (name or "").strip("\x00\t\n\x0b\x0c\r ") or None


def validate_sheet(content, allowed_venues):
    """Return a workbook's (row, rule, value) errors and, if valid, its typed rows by row number."""
    cells = read_first_worksheet(content)
    if cells is None:
        return [(0, "workbook", None)], {}
    values = defaultdict(
        lambda: None, {address: cell[1] for address, cell in cells.items()}
    )
    venue = values[1, 2]
    raw_date = values[1, 4]
    game_on = values[2, 2]
    winner = values[2, 7]
    game_date = (
        date.fromisoformat(raw_date) if raw_date and cells[1, 4][0] == "date" else None
    )
    checks = [
        (0, "venue", venue, venue is None or venue in allowed_venues),
        (0, "date", raw_date, game_date is not None),
        (0, "weekday", raw_date, game_date is None or game_date.isoweekday() == 4),
        (0, "game_on", game_on, game_on in ("Yes", "No")),
        (0, "winner", winner, game_on != "Yes" or trim_name(winner)),
    ]
    used_rows = [row_no for row_no, _ in cells] or [0]
    roster_rows = {
        n: [values[n, col] for col in (1, 2, 3)]
        for n in range(min(used_rows) + 3, max(used_rows) + 1)
    }
    for row_no, (player, attend, eat) in roster_rows.items():
        checks.append((row_no, "player", player, trim_name(player)))
        checks.append((row_no, "attend", attend, attend in FLAG_VALUES))
        checks.append((row_no, "eat", eat, eat in FLAG_VALUES))
    if errors := [check[:3] for check in checks if not check[3]]:
        return errors, {}
    winner_name = trim_name(winner) if game_on == "Yes" else None
    return [], {
        row_no: (
            game_date,
            venue,
            FLAG_VALUES[game_on],
            trim_name(player),
            FLAG_VALUES[attend],
            FLAG_VALUES[eat],
            winner_name,
        )
        for row_no, (player, attend, eat) in roster_rows.items()
    }


def get_allowed_venues(tables_dir):
    allowed_venues = defaultdict(set)
    for entry in read_table_dicts(tables_dir, "venue_lists"):
        if entry["list_name"] == "allowed":
            allowed_venues[entry["league_id"]].add(entry["venue"])
    return allowed_venues


def follow(name, aliases):
    """Apply (old, new) aliases in order and return the final name and the number applied."""
    hops = 0
    for old_name, new_name in aliases:
        if name == old_name:
            name, hops = new_name, hops + 1
    return name, hops


def load_archives(tables_dir):
    """Return all archive validation errors, ledger rows for valid leagues, and rejected league IDs."""
    allowed_venues = get_allowed_venues(tables_dir)
    aliases_by_league = defaultdict(list)
    for alias in sorted(
        read_table_dicts(tables_dir, "name_aliases"), key=itemgetter("alias_id")
    ):
        aliases_by_league[alias["league_id"]].append(
            (alias["old_name"], alias["new_name"])
        )
    errors, ledger = [], []
    for archive in read_table_dicts(tables_dir, "zip_archives"):
        archive_id, league_id = archive["archive_id"], archive["league_id"]
        if read_archive_members(archive["file_bytes"]) is None:
            errors.append((archive_id, league_id, None, 0, "archive", None))
        for name, content in read_weekly_workbooks(archive["file_bytes"]):
            sheet_errors, rows = validate_sheet(content, allowed_venues[league_id])
            errors += [(archive_id, league_id, name, *error) for error in sheet_errors]
            for row in rows.values():
                ledger.append(
                    (
                        league_id,
                        *(
                            follow(value, aliases_by_league[league_id])[0]
                            for value in row
                        ),
                    )
                )
    key_counts = Counter(itemgetter(0, 1, 4)(row) for row in ledger)
    rejected_leagues = {error[1] for error in errors} | {
        key[0] for key, n in key_counts.items() if n > 1
    }
    return (
        errors,
        [row for row in ledger if row[0] not in rejected_leagues],
        rejected_leagues,
    )


def build_loaded_tables(tables_dir, folder):
    """Copy the tables, loading the ledger from the archives and filtering members to its leagues."""
    _, ledger, _ = load_archives(tables_dir)
    source_tables = {
        name: read_table_tuples(tables_dir, name) for name in TABLE_SCHEMAS
    }
    league_ids = {row[0] for row in ledger}
    members = [row for row in source_tables["member_profiles"] if row[1] in league_ids]
    return write_tables(
        folder, **source_tables | {"game_ledger": ledger, "member_profiles": members}
    )


def ingest_uploads(tables_dir):
    """Return the rows from each sheet's latest valid upload and the IDs of invalid uploads."""
    allowed_venues = get_allowed_venues(tables_dir)
    rows_by_sheet = {}
    invalid_ids = set()
    uploads = read_table_dicts(tables_dir, "workbook_files")
    for upload in sorted(uploads, key=itemgetter("uploaded_at", "workbook_id")):
        if not upload["file_name"].endswith(".xlsx"):
            continue
        workbook_id, league_id = upload["workbook_id"], upload["league_id"]
        errors, rows = validate_sheet(upload["file_bytes"], allowed_venues[league_id])
        if errors or len({row[3] for row in rows.values()}) < len(rows):
            invalid_ids.add(workbook_id)
        else:
            records = [
                (workbook_id, row_no, league_id, *row) for row_no, row in rows.items()
            ]
            rows_by_sheet[league_id, upload["file_name"]] = records
    return [
        record for records in rows_by_sheet.values() for record in records
    ], invalid_ids
