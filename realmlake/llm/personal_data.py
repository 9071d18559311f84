"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds candidate positions (anchors): at-signs, URL schemes, keywords such as "IBAN" or
"Street", and number prefixes. A small parser for the anchor's PII type then scans outward to the boundaries of the
value and validates it. No shuffle is needed, and the run time is linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pattern-only types are detected by format alone; the others require a URL scheme or a keyword.
PATTERN_ONLY_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *PATTERN_ONLY_PII_TYPES,
    "login",
    "local_phone",
    "iban",
    "account",
    "national_id",
    "address",
)

# Keywords that precede an identifier, and street name suffixes.
_PHONE_KEYWORDS = (
    "tel",
    "telephone",
    "phone",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ACCOUNT_KEYWORDS = ("account", "acct", "konto", "kontonummer", "compte", "cuenta")
_ID_KEYWORDS = ("ssn", "social security", "passport")
_STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Road",
    "Boulevard",
    "Lane",
    "Drive",
    "Court",
    "St.",
    "Ave.",
    "Rd.",
    "Blvd.",
)

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_LABEL_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_PHONE_CHARS = frozenset(string.digits + " ().-")
_USER_INFO_CHARS = frozenset(string.ascii_letters + string.digits + "-._~%!$&'()*+,;=:")
_UPPER_ALNUM_CHARS = frozenset(string.ascii_uppercase + string.digits)

_KEYWORD_SUFFIX_PATTERN = re.compile(
    r"\.? ?(?:number|no\.?|nr\.?|id)?[ :#=]{0,4}", re.IGNORECASE
)
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<!\w)[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][\w'.-]*|[0-9]{1,3}(?:st|nd|rd|th)) ){1,3}\Z"
)
_ADDRESS_SUFFIX_PATTERN = re.compile(
    r"(?:,? (?:Apt\.?|Suite|Unit) \w{1,6})?(?:,(?: [A-Z][a-z]{1,20}){1,3}, [A-Z]{2} [0-9]{5})?"
)
_ID_NUMBER_PATTERN = re.compile(
    r"(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[A-Z]{0,2}[0-9]{7,9})(?![\w-])"
)

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end offsets (``at``, ``after``), and the end of the previous match of
# the same PII type (``floor``). It returns (start, end, is_valid) for the value at the anchor, or None if there is none.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return the PII ``spans`` of each (``doc_id``, ``text``) row: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted in ``PII_TYPES`` order, then by start. Spans of the same type never overlap, and a value that fails
    validation is not rescanned for a shorter match. Null or empty texts have no spans, and long texts are scanned in
    full. Ids may be null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    spans = _build_scan_column(
        lambda _, pii_spans: pii_spans,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the type of the earliest span. Null texts and all other
    columns are left unchanged.
    """
    return documents.withColumn("text", _build_scan_column(_redact_spans, "string"))


def _build_scan_column(
    build_result: Callable[[str | None, list[Span]], object], result_type: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                [
                    build_result(text, find_pii_spans(text or "", automaton))
                    for text in texts
                ],
                arrow_type,
            )

    return scan("text")


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def build_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length, PII type and parser."""

    def expand_case_variants(keywords: tuple[str, ...]) -> list[str]:
        return [
            variant
            for keyword in keywords
            for variant in (
                keyword,
                keyword.capitalize(),
                keyword.title(),
                keyword.upper(),
            )
        ]

    digits = string.digits
    detectors: dict[str, tuple[list[str], Parser]] = {
        "email": (["@"], _parse_email),
        "ip": ([f"{a}.{b}" for a, b in product(digits, digits)], _parse_ip_address),
        "card": (
            ["".join(parts) for parts in product(digits, ("", " ", "-"), digits)],
            _parse_card_number,
        ),
        "phone": (["+" + digit for digit in digits], _parse_phone),
        "login": (["://"], _parse_url_credentials),
        "local_phone": (
            expand_case_variants(_PHONE_KEYWORDS),
            _make_keyword_parser(_find_local_phone_end),
        ),
        "iban": (expand_case_variants(("iban",)), _make_keyword_parser(_find_iban_end)),
        "account": (
            expand_case_variants(_ACCOUNT_KEYWORDS),
            _make_keyword_parser(_find_account_number_end),
        ),
        "national_id": (
            expand_case_variants(_ID_KEYWORDS),
            _make_keyword_parser(_find_national_id_end),
        ),
        "address": (list(_STREET_SUFFIXES), _parse_street_address),
    }
    automaton = ahocorasick.Automaton()
    for pii_type, (anchors, parser) in detectors.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), pii_type, parser))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    spans = []
    end_by_type = dict.fromkeys(PII_TYPES, 0)
    for last_idx, (length, pii_type, parser) in automaton.iter(text):
        if last_idx + 1 - length >= end_by_type[pii_type] and (
            parsed := parser(
                text, last_idx + 1 - length, last_idx + 1, end_by_type[pii_type]
            )
        ):
            start, end_by_type[pii_type], is_valid = parsed
            if is_valid:
                spans.append((pii_type, start, end_by_type[pii_type]))
    return sorted(spans, key=lambda span: PII_TYPES.index(span[0]))


def _scan_backward(
    text: str, at: int, allowed_chars: frozenset[str], floor: int
) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _scan_forward(text: str, at: int, allowed_chars: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed_chars:
        at += 1
    return at


def _groups(
    text: str,
    at: int,
    allowed_chars: frozenset[str],
    separators: str,
    max_groups: int = -1,
) -> tuple[list[str], int]:
    """Parse groups of allowed characters delimited by single separators. Return the groups and the last one's end offset."""
    groups, end = [], at
    while (
        len(groups) != max_groups
        and (group_end := _scan_forward(text, at, allowed_chars)) > at
    ):
        groups.append(text[at:group_end])
        end, at = group_end, group_end + 1
        if text[group_end:at] not in separators:
            break
    return groups, end


def _scan_phone_number(text: str, at: int) -> tuple[int, int]:
    """Return the digit count of the phone number starting at ``at``, and the offset just past its last digit."""
    number = text[at : _scan_forward(text, at, _PHONE_CHARS)].rstrip(" ().-")
    return sum(map(str.isdigit, number)), at + len(number)


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at, _EMAIL_LOCAL_PART_CHARS, floor)
    domain_labels, end = _groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at and len(domain_labels) > 1 else None


def _parse_ip_address(text: str, at: int, _after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at, _DIGITS, floor)
    octets, end = _groups(text, start, _DIGITS, ".", 4)
    return (
        (start, end, all(float(octet) <= 255 for octet in octets))
        if len(octets) == 4
        else None
    )


def _parse_card_number(text: str, at: int, _after: int, _floor: int) -> ParseResult:
    groups, end = _groups(text, at, _DIGITS, " -")
    digits = "".join(groups)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return at, end, 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, at: int, _after: int, _floor: int) -> ParseResult:
    num_digits, end = _scan_phone_number(text, at + 1)
    return at, end, 8 <= num_digits <= 15


def _parse_url_credentials(text: str, at: int, after: int, _floor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and its host."""
    end = _scan_forward(text, after, _USER_INFO_CHARS)
    return (
        (after, end, True)
        if text[at - 1 : at].isalnum() and end > after and text[end : end + 1] == "@"
        else None
    )


def _parse_street_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    prefix_match = _ADDRESS_PREFIX_PATTERN.search(text, max(floor, at - 80), at)
    if prefix_match is None or text[after : after + 1].isalnum():
        return None
    return prefix_match.start(), _ADDRESS_SUFFIX_PATTERN.match(text, after).end(), True


def _make_keyword_parser(find_value_end: Callable[[str, int], int | None]) -> Parser:
    """Build a parser for values that follow a whole-word keyword and an optional suffix such as "no.:"."""

    def parse(text: str, at: int, after: int, _floor: int) -> ParseResult:
        if text[at - 1 : at].isalnum() or text[after : after + 1].isalnum():
            return None
        start = _KEYWORD_SUFFIX_PATTERN.match(text, after).end()
        end = find_value_end(text, start)
        return None if end is None else (start, end, True)

    return parse


def _find_local_phone_end(text: str, start: int) -> int | None:
    num_digits, end = _scan_phone_number(text, start)
    return end if 7 <= num_digits <= 15 else None


def _find_iban_end(text: str, start: int) -> int | None:
    """Return the end offset of the longest sequence of groups that passes the IBAN mod-97 check, or None.

    Trailing groups are dropped one at a time because an uppercase word may follow the IBAN.
    """
    groups, end = _groups(text, start, _UPPER_ALNUM_CHARS, " ", 9)
    while len(iban := "".join(groups)) >= 15:
        is_well_formed = len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        if (
            is_well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return end
        end -= len(groups.pop()) + 1
    return None


def _find_account_number_end(text: str, start: int) -> int | None:
    groups, end = _groups(text, start, _DIGITS, " -")
    return end if 8 <= len("".join(groups)) <= 20 else _find_iban_end(text, start)


def _find_national_id_end(text: str, start: int) -> int | None:
    id_match = _ID_NUMBER_PATTERN.match(text, start)
    return id_match.end() if id_match else None
