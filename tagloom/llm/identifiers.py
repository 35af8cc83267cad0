"""Detect identifiers in a single text: matches of validated formats, and candidates that need more context.

All patterns run in time linear in the text length. Offsets are in code points, with exclusive ends.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Kinds that can be validated by format alone. The order breaks ties between spans with the same start.
VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALIDATED_KINDS, "secret")
# A text without any of these characters cannot contain an identifier.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A long assigned value containing a digit, and the key names that mark it as a credential.
_ASSIGNED_VALUE = re.compile(
    r"""[=:] ?["']?((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+)"""
)
_SECRET_NAMES = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "apikey",
    "access_key",
)

# Seven or more digits with optional separators, or a word containing a digit or an @.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9_.@+-])(?:\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+|[A-Za-z_.+-]*+[0-9@])[A-Za-z0-9_.@+-]*+"
)
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|[^\w\s]|\d(?<!\d\d)")
_CONTEXT_CHARACTERS, _MAX_REACH = 48, 4
_MIN_CHARACTERS, _MIN_DIGITS = 6, 7
_DIGITS_TO_ZERO = str.maketrans(string.digits, "0" * 10)


class Span(NamedTuple):
    """An identifier in a text. If `is_learned`, it was detected only by a context pattern with this `confidence`."""

    start: int
    end: int
    kind: str
    is_learned: bool = False
    confidence: float = 1.0


class Candidate(NamedTuple):
    """A potential identifier, with its lexical context `patterns` and possible `kinds`."""

    start: int
    end: int
    patterns: tuple[str, ...]
    kinds: tuple[str, ...]


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_seed_spans(text: str) -> list[Span]:
    """Return each format's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    for match in _ASSIGNED_VALUE.finditer(text):
        if (
            text[max(0, match.start() - 16) : match.start()]
            .rstrip("\"' ")
            .lower()
            .endswith(_SECRET_NAMES)
        ):
            spans.append(Span(*match.span(1), "secret"))
    return sort_spans(spans)


def candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate identifiers with their context patterns.

    Each pattern is a coarse shape with one or two neighbouring tokens, such as 'me at <number>'. If the tokens on
    the left are punctuation, an extra pattern extends back to the preceding word: 'mobile " : " <number>'.
    """
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip("._+-")
        if len(value) < _MIN_CHARACTERS or not (shape := _shape(value)):
            continue
        start = match.start()
        end = match.start() + len(value)
        *_, prev2, prev1 = left_tokens = [
            "^",
            "^",
            *_context(text[max(0, start - _CONTEXT_CHARACTERS) : start]),
        ]
        next1, next2, *_ = [*_context(text[end : end + _CONTEXT_CHARACTERS]), "$", "$"]
        patterns = [
            (prev1, shape),
            (prev2, prev1, shape),
            (prev1, shape, next1),
            (shape, next1, next2),
        ]
        lookback = next(
            (
                n
                for n, token in enumerate(reversed(left_tokens), 1)
                if token[0].isalpha()
            ),
            0,
        )
        if 2 < lookback <= _MAX_REACH:
            patterns.append((*left_tokens[-lookback:], shape))
        # Require at least one word, since punctuation alone is too weak a signal.
        lexical_patterns = [
            pattern
            for pattern in patterns
            if any(token[0].isalpha() for token in pattern)
        ]
        yield Candidate(
            start,
            end,
            tuple(map(" ".join, lexical_patterns)),
            _possible_kinds(value, shape),
        )


def _context(text: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(text.lower().translate(_DIGITS_TO_ZERO))


def _shape(value: str) -> str | None:
    if "@" in value:
        return "<handle>"
    if any(map(str.isalpha, value)):
        return "<code>"
    return "<number>" if len(_digits(value)) >= _MIN_DIGITS else None


def _possible_kinds(value: str, shape: str) -> tuple[str, ...]:
    """Return the identifier kinds that `value` could be, regardless of formatting.

    For example, a number cannot be a card if it fails the Luhn check, or a phone if it has more than 15 digits.
    """
    if shape != "<number>":
        return KINDS
    digits = _digits(value)
    digit_groups = re.findall("[0-9]+", value)
    is_possible = {
        "ip": len(digit_groups) >= 4 and _is_ip(".".join(digit_groups[:4])),
        "card": 12 <= len(digits) <= 19 and _passes_luhn(digits),
        "phone": len(digits) <= 15,
        "secret": True,
    }
    return tuple(filter(is_possible.get, KINDS))


def _find_emails(text: str) -> Iterator[Span]:
    # Scan left from each @ to avoid trying every character as the start of a local part.
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span(start, cursor, "email")


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15
