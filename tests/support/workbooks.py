"""Build in-memory XLSX workbooks and ZIP archives from raw content."""

import io
import warnings
import zipfile
from datetime import date
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def links(*targets):
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{relationships_xml}</Relationships>"


def build_workbook_parts(rows_xml, shared_xml="", formats=(14,), from_1904=False):
    """Build the XML parts of a workbook whose first worksheet is not ``sheet1.xml``.

    Style n uses the n-th entry of ``formats`` (1-based): a built-in format ID or a custom code.
    """
    format_ids = [
        code if isinstance(code, int) else 164 + n for n, code in enumerate(formats)
    ]
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids]
    )
    sheet_template = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{{}}</sheetData></worksheet>'
    return {
        "_rels/.rels": links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet name="First" sheetId="2" r:id="r1"/>'
            '<sheet name="Second" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NAMESPACE}"><numFmts>{custom_formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_xml}</sst>',
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="1"><c r="A1"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
    }


def workbook(rows_xml, **options):
    return build_zip(build_workbook_parts(rows_xml, **options).items())


def build_cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, int):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = escape(value, {"\r": "&#13;"})
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def build_weekly_workbook(venue, game_date, game_on, winner, roster, first_row=1):
    """Build a weekly workbook. ``roster`` contains (player, attend, eat) rows."""
    rows = [
        ["Venue", venue, "Date", game_date],
        ["Game on", game_on, None, None, None, "Winner", winner],
        ["Player", "Attend", "Eat"],
        *roster,
    ]
    rows_xml = []
    for row_no, row in enumerate(rows, start=first_row):
        cells = (
            build_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFG", row)
        )
        rows_xml.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return workbook("".join(rows_xml))
