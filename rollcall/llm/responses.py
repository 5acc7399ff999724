"""Extract the text, title and links from an HTTP response in linear time."""

import codecs
import html
import re
import zlib
from itertools import repeat
from typing import NamedTuple

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]++)[^\n]*+\n")
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_MAX_DECOMPRESSED_BYTES = 2**28

_TAG_TAIL_PATTERN = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
# Elements that browsers render on their own line.
_BLOCK_TAGS = """
address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr li main nav ol option p pre section table td th title tr ul
"""
_HIDDEN_CONTENT_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*+>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG_RE = re.compile(rf"</?([A-Za-z!?][A-Za-z0-9-]*+){_TAG_TAIL_PATTERN}")
_TITLE_RE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
_LINK_RE = re.compile(
    r"""<a\s(?:[^<>]*?\s)??href\s*+=\s*+("[^"<>]*+|'[^'<>]*+|[^\s<>]++)""",
    re.IGNORECASE,
)
_MULTI_SPACE_RE = re.compile("   *")
_LINE_BREAKS = dict.fromkeys(_BLOCK_TAGS.split(), "\0")


class Response(NamedTuple):
    """A parsed response. ``text`` is set for text content, and ``problem`` if parsing failed."""

    http_head: str | None = None
    body_start: int = 0
    title: str | None = None
    links: list[str] | None = None
    text: str | None = None
    problem: str | None = None


def parse_response(raw_response: bytes) -> Response:
    """Dechunk, decompress and decode the response body, and strip any HTML.

    A missing content type defaults to HTML. Bytes that are invalid in the body's charset are
    replaced with U+FFFD.
    """
    blank_line = _BLANK_LINE_RE.search(raw_response)
    if not raw_response.startswith(b"HTTP/") or not blank_line:
        return Response(problem="not an HTTP response")
    head = raw_response[: blank_line.start()].decode("latin-1")
    response = Response(head, blank_line.end())
    header_lines = (line.partition(":") for line in head.lower().split("\n")[1:])
    headers = {name: value.strip() for name, _, value in header_lines}
    content_type = headers.get("content-type", "text/html")
    if not content_type.startswith(("text/", *_HTML_TYPES)):
        return response
    try:
        text = _decode_text(
            _dechunk_and_decompress(raw_response[blank_line.end() :], headers),
            content_type,
        )
        if content_type.startswith(_HTML_TYPES):
            return Response(head, blank_line.end(), *_parse_html(text))
    except (ValueError, zlib.error) as error:
        return response._replace(problem=str(error))
    return response._replace(text=text)


def _dechunk_and_decompress(body: bytes, headers: dict[str, str]) -> bytes:
    # Some crawlers dechunk the body but keep the Transfer-Encoding header.
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_SIZE_RE.match(body):
        chunks, position = [], 0
        while (size_line := _CHUNK_SIZE_RE.match(body, position)) and (
            size := int(size_line[1], 16)
        ):
            position = min(size_line.end() + size, len(body))
            chunks.append(body[size_line.end() : position])
        body = b"".join(chunks)
    encoding = headers.get("content-encoding") or "identity"
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
    body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("the body inflates to over 256 MB")
    return body


def _decode_text(body: bytes, content_type: str) -> str:
    charset = _CHARSET_RE.search(content_type) or _CHARSET_RE.search(
        body[:1024].decode("latin-1")
    )
    if (
        charset
        and charset[1].lower() != "utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        try:
            # Some codecs can produce lone surrogates, which are invalid in a UTF-8 column.
            body = body.decode(charset[1], "replace").encode(errors="replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")


def _parse_html(page: str) -> tuple[str | None, list[str], str]:
    """Return the title, unresolved link targets, and visible text with one line per block."""
    page = _HIDDEN_CONTENT_RE.sub("", page.replace("\0", ""))
    title = _TITLE_RE.search(page)
    links = [html.unescape(href.lstrip("\"'")) for href in _LINK_RE.findall(page)]
    parts = _TAG_RE.split(page)
    parts[1::2] = map(_LINE_BREAKS.get, map(str.lower, parts[1::2]), repeat(""))
    lines = _to_plain_text("".join(parts)).split("\0")
    return (
        title and _to_plain_text(title[1]),
        links,
        "\n".join(filter(None, map(str.strip, lines))),
    )


def _to_plain_text(markup: str) -> str:
    text = (
        "&".join(map(html.unescape, markup.split("&amp;"))) if "&" in markup else markup
    )
    for whitespace in "\t\n\f\r":
        text = text.replace(whitespace, " ")
    return _MULTI_SPACE_RE.sub(" ", text).strip()
