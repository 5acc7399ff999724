"""File formats for published datasets, with options that round-trip every value."""

import uuid
from dataclasses import dataclass, field

from rollcall.storage import COMPACT_CODEC

DATE_FORMAT = "MM/dd/yyyy"

_CSV = {"header": "true", "escape": '"', "lineSep": "\n", "dateFormat": DATE_FORMAT}


@dataclass(frozen=True)
class FormatOptions:
    """Spark writer and reader options for a file format."""

    write: dict[str, str] = field(default_factory=dict)
    read: dict[str, str] = field(default_factory=dict)


FORMATS = {
    "parquet": FormatOptions(write={"compression": COMPACT_CODEC}),
    "csv": FormatOptions(
        write={
            **_CSV,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            # Keep each file small enough to open in a spreadsheet and to read in a single task.
            "maxRecordsPerFile": "1000000",
        },
        read={
            **_CSV,
            "multiLine": "true",
            # The parser would otherwise treat NUL as an escape character.
            "charToEscapeQuoteEscaping": '"',
            # An unquoted empty field always reads as null. A quoted empty string ("") would too,
            # unless nullValue is a sentinel that never appears in the data.
            "nullValue": uuid.uuid4().hex,
        },
    ),
}
