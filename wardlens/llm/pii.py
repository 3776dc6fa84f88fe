"""PII detection: regexes find candidate spans, validators check them, and context words score them.

Detection is a row-wise map and runs in time linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from wardlens.llm.texts import map_texts
from wardlens.operators.columns import with_fields

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

# Context words within CONTEXT_CHARS of a span raise or lower its score by CONTEXT_SCORE_BOOST.
CONTEXT_CHARS = 40
CONTEXT_SCORE_BOOST = 0.3

_PII_PREFILTER_PATTERN = regex.compile("[0-9@]")
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether the account number passes the IBAN mod-97 checksum."""
    chars = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Detector:
    """Detection rule for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. A match that fails the
    ``confirm`` validator is dropped, and its substrings are not retried. Valid matches start at
    ``score``, which increases if any ``supporting`` word is nearby and decreases if any
    ``opposing`` word is. A span is reported if its final score is at least ``threshold``.
    """

    kind: str
    pattern: "regex.Pattern"
    confirm: Callable[[str], bool]
    score: float
    supporting: tuple[str, ...]
    opposing: tuple[str, ...] = (
        "order",
        "invoice",
        "serial",
        "isbn",
        "tracking",
        "part",
    )
    threshold: float = 0.0

    def score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
        boost_sign = words.isdisjoint(self.opposing) - words.isdisjoint(self.supporting)
        return round(
            min(max(self.score + CONTEXT_SCORE_BOOST * boost_sign, 0.0), 1.0), 6
        )


# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# (*SKIP) resumes the search after a failed run, avoiding quadratic time without changing matches.
DETECTORS = (
    Detector(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirm=bool,
        score=0.7,
        supporting=("email", "mail", "contact", "courriel", "correo", "kontakt"),
        opposing=("git", "ssh", "npm"),
    ),
    Detector(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        confirm=_is_ip,
        score=0.6,
        supporting=("ip", "address", "host", "client", "server", "login"),
        opposing=("version", "release", "build", "section"),
    ),
    Detector(
        "card",
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        confirm=_is_card,
        score=0.7,
        supporting=(
            "card",
            "credit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
    ),
    Detector(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirm=lambda value: 10 <= len(_extract_digits(value)) <= 15,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Detector(
        "iban",
        regex.compile(rf"(?=[A-Z][A-Z][0-9])\b(?:{_IBAN_PATTERN})\b"),
        confirm=passes_mod97,
        score=0.8,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        threshold=0.5,
    ),
    Detector(
        "ssn",
        regex.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirm=_is_social_security_number,
        score=0.3,
        supporting=("ssn", "social", "security", "taxpayer"),
        threshold=0.5,
    ),
    Detector(
        "local_phone",
        regex.compile(
            r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"(?!\w|[ .-][0-9])"
        ),
        confirm=lambda value: _extract_digits(value)[0] >= 2,
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        threshold=0.5,
    ),
)

Span = tuple[str, int, int, float]


def find_spans(text: str, detectors: Sequence[Detector] = DETECTORS) -> list[Span]:
    """Return ``(kind, start, end, score)`` per PII match, sorted by start, then detector order."""
    if detectors is DETECTORS and not _PII_PREFILTER_PATTERN.search(text):
        return []
    spans = [
        (detector.kind, *match.span(), score)
        for detector in detectors
        for match in detector.pattern.finditer(text)
        if detector.confirm(match[0])
        and (score := detector.score_at(text, *match.span())) >= detector.threshold
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame, text_col: str = "text", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``spans`` column with the PII matches in each full text, scored from 0 to 1.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may
    overlap. Valid email addresses, IP addresses, card numbers and international phone numbers are
    always reported; SSNs and local phone numbers require supporting context words.
    Null or empty text yields no spans, and duplicate rows are scanned independently.
    """
    return docs.withColumn(
        "spans",
        map_texts(text_col, lambda text: find_spans(text, detectors), SPANS_SCHEMA),
    )


def redact_personal_data(
    docs: DataFrame, text_col: str = "text", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add ``spans`` as in :func:`detect_pii`, plus ``redacted``, the text with PII masked."""

    def redact(text: str) -> tuple[list[Span], str]:
        spans = find_spans(text, detectors)
        return spans, mask_spans(text, spans)

    return with_fields(
        docs,
        map_texts(text_col, redact, f"struct<spans: {SPANS_SCHEMA}, redacted: string>"),
    )
