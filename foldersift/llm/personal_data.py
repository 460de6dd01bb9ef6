"""Detect personal data (PII) in text using regex matching, validation and context-based scoring.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers are the base kinds:
valid matches are always reported. The other kinds are easily confused with ordinary numbers, so
they are reported only if their score reaches a threshold.
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import regex
from pyspark.sql import DataFrame

from foldersift.llm.spans import Span, with_spans

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

# Negative context words, which suggest that a number identifies an item rather than a person.
IMPERSONAL_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return bool(_digits(candidate)) and sum(map(bool, candidate.split(":"))) >= 3


def _is_card(candidate: str) -> bool:
    digits = _digits(candidate)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_digits(candidate)) <= 15


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return 15 <= len(compact) <= 34 and passes_mod97(compact)


def _is_social_security(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(candidate: str) -> bool:
    weighted = zip(map(int, candidate), (3, 7, 1) * 3, strict=True)
    return sum(digit * weight for digit, weight in weighted) % 10 == 0


@dataclass(frozen=True)
class Recogniser:
    """Detector for one kind of PII. ``score`` is a valid match's score before context adjustment."""

    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    context_words: str
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in self.pattern.finditer(text):
            if self.confirms(match[0]):
                start, end = match.span()
                yield Span(
                    start, end, self.kind, self._score_at(text, start, end), self.base
                )

    def _score_at(self, text: str, start: int, end: int) -> float:
        words_before = _WORD.findall(
            text[max(start - CONTEXT_CHARS, 0) : start].lower()
        )
        words_after = _WORD.findall(text[end : end + CONTEXT_CHARS].lower())
        has_positive_context = not {*words_before, *words_after}.isdisjoint(
            self.context_words.split()
        )
        has_negative_context = not IMPERSONAL_WORDS.isdisjoint(words_before[-2:])
        return min(
            max(
                self.score
                + CONTEXT_WEIGHT * (has_positive_context - has_negative_context),
                0.0,
            ),
            1.0,
        )


# The lookbehinds in the first two patterns don't affect the matches. They prevent a long run of
# letters or digits from being rescanned at every position.
RECOGNISERS = (
    Recogniser(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirms=bool,
        score=0.8,
        context_words="contact correo courriel email mail write",
        base=True,
    ),
    Recogniser(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        confirms=_is_ipv4,
        score=0.6,
        context_words="address client host ip login server",
        base=True,
    ),
    Recogniser(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        confirms=_is_card,
        score=0.7,
        context_words="amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
    ),
    Recogniser(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirms=_is_phone,
        score=0.6,
        context_words="call fax mobile phone tel telefon teléfono téléphone",
        base=True,
    ),
    Recogniser(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{2})[A-Z0-9]{1,3})?)\b"
        ),
        confirms=_is_iban,
        score=0.85,
        context_words="account bank compte cuenta iban konto transfer",
    ),
    Recogniser(
        "ipv6",
        regex.compile(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        confirms=_is_ipv6,
        score=0.6,
        context_words="address client host ip login server",
    ),
    Recogniser(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirms=_is_social_security,
        score=0.4,
        context_words="security social ssn taxpayer",
    ),
    Recogniser(
        "routing",
        regex.compile(r"(?<![\w.-])[0-9]{9}(?![\w-])"),
        confirms=_is_routing_number,
        score=0.3,
        context_words="aba bank routing wire",
    ),
    Recogniser(
        "local_phone",
        regex.compile(
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}\b"
        ),
        confirms=_is_phone,
        score=0.3,
        context_words="call fax mobile phone tel telefon teléfono téléphone",
    ),
)

KINDS = tuple(recogniser.kind for recogniser in RECOGNISERS)
BASE_KINDS = tuple(recogniser.kind for recogniser in RECOGNISERS if recogniser.base)


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``spans`` column with the personal data found in ``text``, scored from 0 to 1.

    Matches of each kind are leftmost and non-overlapping, and substrings of an invalid match are
    not retried. Non-base spans that are fully covered by base spans are dropped.

    Rows are processed independently with no shuffle, so duplicates and null ids are preserved. Null
    or empty text has no spans, and very long text is scanned in full. An existing ``spans`` column
    is replaced, all others are kept, and empty input gives an empty result.
    """
    return with_spans(
        docs, partial(personal_spans, threshold=threshold), trigger="[0-9@]"
    )


def personal_spans(text: str, threshold: float = 0.5) -> Iterator[Span]:
    uncovered_mask = bytearray(b"\1") * len(text)
    for recogniser in RECOGNISERS:
        for span in recogniser.spans(text):
            if span.base:
                uncovered_mask[span.start : span.end] = bytes(span.end - span.start)
                yield span
            elif span.score >= threshold and any(uncovered_mask[span.start : span.end]):
                yield span
