"""PII span detection: strict patterns, high-recall candidate generation, and feature extraction for candidates.

Offsets are in code points, and end offsets are exclusive. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

# Keywords that typically precede each kind of PII, then keywords and units that precede or follow non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach correo courriel".split(),
    "ip": "ip ipv host address client server login".split(),
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono".split(),
    "iban": "iban account transfer bank konto compte cuenta".split(),
    "national_id": "ssn social security taxpayer insurance".split(),
    "secret": "token key secret password bearer auth apikey passwort".split(),
}
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn sku ticket version build commit sha checksum hash uuid timestamp date "
    "total population price pages section available"
).split()
UNITS = "usd eur dollars euros km kg bytes ms people views".split()

_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
} | dict.fromkeys(NON_PII_KEYWORDS, "")
_CONTEXT_CHARS, _NO_CUE = 48, 9
_MAX_MAILBOX_LENGTH = 64
# Valid digit counts for each numeric PII kind.
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "national_id": range(9, 10),
    "card": range(13, 20),
}
_MAX_DIGITS = max(counts[-1] for counts in _DIGIT_COUNT_RANGES.values())

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_STRICT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOMAIN = re.compile(
    r"(?:@ ?| @ | at | AT | [\[(](?i:at)[\])] ?|\[(?i:at)\]|\((?i:at)\))"
    r"[\w-]++(?:(?:\.| (?i:dot) | ?[\[(](?i:dot)[\])] ?)[\w-]++)++"
)
_MAILBOX = re.compile(r"[\w.%+'-]*\w")
_DIGIT = re.compile(r"[0-9]")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]++)")
_NEXT_DIGIT_GROUP = re.compile(r"[ ()./-]{1,2}([0-9]++)")
_IPV6_ADDRESS = re.compile(
    r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:])"
)
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
_SECRET_TOKEN = re.compile(r"(?<![\w+/-])[\w+/-]{16,}+={0,2}")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;=:]{8,}+)""")
_GROUP = re.compile(r"[^\W_]+")
_WORD = re.compile(r"[^\W\d_]+")
_CHAR_CLASS_RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")
_ADJACENT_DIGITS = re.compile(r"[ ().,/-]{0,2}([0-9]*)")
_CHARACTER_CLASSES = ("\n", " \t", "\"'", ".", ",", "-/", "(", ")", "+", "=:")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield high-confidence PII spans: for each kind, the leftmost non-overlapping matches that pass validation.

    Detects emails, IPv4 addresses, card numbers of 16 to 19 digits that pass the Luhn check, and phone numbers of
    8 to 15 digits with a leading plus sign. Substrings of an invalid match are not retried.
    """
    cursor = 0
    for domain in _STRICT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())
    for line_bounds in _lines_with_digits(text):
        for match in _STRICT_IP.finditer(text, *line_bounds):
            if all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
            ):
                yield Span("ip", *match.span())
        for match in _STRICT_CARD.finditer(text, *line_bounds):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield Span("card", *match.span())
        for match in _STRICT_PHONE.finditer(text, *line_bounds):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that might be PII. Most candidates are false positives, and many overlap."""
    for domain in _OBFUSCATED_DOMAIN.finditer(text):
        before = text[max(domain.start() - _MAX_MAILBOX_LENGTH, 0) : domain.start()]
        if mailbox := _MAILBOX.match(before[::-1]):
            yield Span("email", domain.start() - mailbox.end(), domain.end())
    for line_bounds in _lines_with_digits(text):
        yield from _find_numeric_candidates(text, *line_bounds)
        yield from (
            Span("ip", *match.span())
            for match in _IPV6_ADDRESS.finditer(text, *line_bounds)
        )
        for match in _IBAN.finditer(text, *line_bounds):
            ends = (group.end() for group in _GROUP.finditer(text, *match.span(1)))
            yield from (
                Span("iban", match.start(), end)
                for end in ends
                if end - match.start() >= 15
            )
        token_bounds = {
            match.span() for match in _SECRET_TOKEN.finditer(text, *line_bounds)
        }
        token_bounds |= {
            match.span(1) for match in _ASSIGNED_VALUE.finditer(text, *line_bounds)
        }
        yield from (
            Span("secret", *bounds)
            for bounds in sorted(token_bounds)
            if _DIGIT.search(text, *bounds)
        )


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: format features followed by context features."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return _format_features(span.kind, text[span.start : span.end]) + _context_features(
        span.kind, before, after
    )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN has remainder 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while digit := _DIGIT.search(text, end):
        start = text.rfind("\n", 0, digit.start()) + 1
        end = text.find("\n", digit.start())
        end = len(text) if end < 0 else end
        yield start, end


def _find_numeric_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield every run of adjacent digit groups, once for each PII kind that allows its digit count."""
    for first in _DIGIT_GROUP.finditer(text, start, end):
        last, num_digits = first, 0
        while (
            last
            and (num_digits := num_digits + last.end() - last.start(1)) <= _MAX_DIGITS
        ):
            yield from (
                Span(kind, first.start(), last.end())
                for kind, counts in _DIGIT_COUNT_RANGES.items()
                if num_digits in counts
            )
            last = _NEXT_DIGIT_GROUP.match(text, last.end(), end)


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether a value passes validation for its kind. Kinds without a validation rule always pass."""
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "email":
        return "@" in value or "dot" in _WORD.findall(value.lower())
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    return True


def _format_features(kind: str, value: str) -> list[float]:
    digits = _extract_digits(value)
    group_sizes = [len(group) for group in _GROUP.findall(value)] or [0]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        _is_well_formed(kind, value, digits),
        *(
            len(value),
            len(digits),
            len(set(value)),
            len(_CHAR_CLASS_RUN.findall(value)) / len(value),
        ),
        *(
            len(group_sizes),
            group_sizes[0],
            group_sizes[len(group_sizes) // 2],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *map(value.count, " .-/+("),
        value.count("(") != value.count(")"),
        int(digits[:1] or -1),
        not value.strip(string.hexdigits),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    """Return the word distance to the nearest preceding keyword of each category, and features of the adjacent text."""
    distances = dict.fromkeys(("own", "other", "harmless"), _NO_CUE)
    words = _WORD.findall(before.lower())[-_NO_CUE:]
    for position, word in enumerate(words, 1):
        if (keyword_kind := _KIND_BY_KEYWORD.get(word)) is not None:
            distances[
                (
                    "own"
                    if keyword_kind == kind
                    else "other" if keyword_kind else "harmless"
                )
            ] = (len(words) - position)
    reversed_before = before[::-1]
    next_word = _WORD.search(after)
    return [
        *distances.values(),
        bool(next_word) and next_word[0].lower() in UNITS,
        before.rstrip(" \"'").endswith(("=", ":")),
        *(
            _character_class(side[offset : offset + 1])
            for side in (reversed_before, after)
            for offset in (0, 1)
        ),
        *(len(_ADJACENT_DIGITS.match(side)[1]) for side in (reversed_before, after)),
    ]


def _character_class(character: str) -> int:
    """Return the character's class ID. An empty string (a text boundary) is treated as a newline."""
    if character.isalnum():
        return -1 - character.isdigit()
    return next(
        (index for index, chars in enumerate(_CHARACTER_CLASSES) if character in chars),
        len(_CHARACTER_CLASSES),
    )
