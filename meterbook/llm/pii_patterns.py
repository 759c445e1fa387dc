"""Regular expressions for PII detection. Each runs in linear time, even on pathological input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_PII_KINDS = ("email", "ip", "card", "phone")
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_SECRET_NAMES = "token|secret|password|api[_-]?key"
_TITLE_PATTERN = rf"\b(?:{_TITLES})\.? "
# Matches a word, stripped of punctuation, that may precede a person's name or a secret.
CUE_WORD_PATTERN = f"(?i)^(?:{_TITLES})$|(?:{_SECRET_NAMES})$"
# Texts that do not match this prefilter cannot produce any spans and can be skipped.
PREFILTER_PATTERN = f"[0-9@]|{_TITLE_PATTERN}"


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points containing PII of the given kind."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Each pattern captures the secret or name that follows a cue word.
_CUE_PATTERNS = {
    "secret": re.compile(
        rf"""(?i:{_SECRET_NAMES}) [:=] ["']?""" r"(?=[\w/+-]{0,200}[0-9])([\w/+-]{12,})"
    ),
    "person": re.compile(_TITLE_PATTERN + "([A-Z][a-z]++(?: [A-Z][a-z]++)?)"),
}


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each email address.

    Anchoring the search on @ avoids retrying the match from every letter of a long word.
    """
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", found)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


def base_spans(text: str) -> list[Span]:
    """Find email addresses, IP addresses, card numbers and phone numbers, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and its substrings are not retried. IP octets must be at most 255, card numbers need 13 to 19
    digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits.
    """
    spans = [Span("email", *offsets) for offsets in _find_emails(text)]
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def announced_spans(text: str) -> list[Span]:
    """Find secrets and names that follow a cue, and all mentions of their words, ignoring case."""
    kind_by_word = {
        word.lower(): kind
        for kind, pattern in _CUE_PATTERNS.items()
        for entity in pattern.findall(text)
        for word in entity.split()
    }
    word_matches = re.finditer(r"[\w/+-]+", text) if kind_by_word else ()
    return [
        Span(kind, *match.span())
        for match in word_matches
        if (kind := kind_by_word.get(match[0].lower()))
    ]
