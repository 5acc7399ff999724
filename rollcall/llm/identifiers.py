"""Find validated and candidate spans of personally identifiable information (PII) in a text.

Every search runs in time linear in the text length, regardless of content.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

KINDS = ("email", "ip", "card", "phone")

# Texts that do not match this pattern contain no validated or candidate spans.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE_RE = re.compile(
    r"""
    (?<![\w.%+-]) [\w.%+-]++ (?: @ | [ ]?[\[(]at[\])][ ]? )                   # an address,
        [\w-]++ (?: (?: \. | [ ]?[\[(]dot[\])][ ]? ) [\w-]++ )*+
    | (?<![\w+]) (?<![0-9][ ().-]) (?<![0-9][ ().-]{2})                       # a long number,
        \+? \(? [0-9] (?: [ ().-]{0,2} [0-9] ){5,}+ (?!\w)
    | (?<![\w-]) (?<!\w:) (?<!::) (?=[A-Za-z:_-]*+[0-9])                      # or a code
        [A-Za-z0-9] [\w:-]{6,} [A-Za-z0-9]
    """,
    re.VERBOSE,
)


def find_validated_spans(text: str) -> Iterator[tuple[str, Span]]:
    """Yield ``(kind, span)`` for valid emails, IPv4 addresses, cards and international phones.

    Each kind is matched left to right without overlap. Matches that fail validation are dropped.
    """
    yield from (("email", span) for span in _find_email_spans(text))
    checks = [
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ]
    for kind, pattern, is_valid in checks:
        yield from (
            (kind, match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidate_spans(text: str, excluded_spans: list[Span]) -> Iterator[Span]:
    """Yield spans outside ``excluded_spans`` that resemble an email, a long number or a code."""
    cursor = 0
    for start, end in [*sorted(excluded_spans), (len(text), len(text))]:
        yield from (
            match.span() for match in _CANDIDATE_RE.finditer(text, cursor, start)
        )
        cursor = max(cursor, end)


def _find_email_spans(text: str) -> Iterator[Span]:
    # Match the domain first: starting at the local part would try every position in a long word.
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
