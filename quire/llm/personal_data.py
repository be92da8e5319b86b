"""Finds personal data in texts, also behind simple disguises, with exact source offsets.

Plain identifiers are matched in the text as it stands.  Then a chain of
transducers rewrites disguises: look-alike letters and digits to ASCII, digits
spelled as words to digits, and forms such as ``(at)`` and ``dot`` to ``@`` and
``.``.  The same patterns run over the rewritten text, and what they find only
there is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind string, start long, end long, disguised boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digits as words in English, German, French and Spanish.
_DIGIT_WORDS = {
    "0": "zero oh null zéro cero", "1": "one eins un uno", "2": "two zwei deux dos",
    "3": "three drei trois tres", "4": "four vier quatre cuatro", "5": "five fünf cinq cinco",
    "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho",
    "9": "nine neun neuf nueve"}
_DIGIT = {word: digit for digit, words in _DIGIT_WORDS.items() for word in words.split()}
_AT, _DOT = "at|arroba", "dot|punkt|point|punto"  # without brackets only "dot" counts: the others are common words
# Cyrillic and Greek letters that look like ASCII ones.
_LOOKALIKES = dict(zip("аАВсСеЕНіІјЈкКМоОрРѕЅТуУхХԁοΟαΑΒΕΖΗΙΚΜνΝρΡΤΥΧ",
                       "aABcCeEHiIjJkKMoOpPsSTyYxXdoOaABEZHIKMvNpPTYX", strict=True))
_HIDDEN = "​"  # stands for every zero-width character

_WORDS = "|".join(sorted(_DIGIT, key=len, reverse=True))
# White space before a disguise is matched from its start only, so long runs of it are read once.
_DISGUISE = re.compile(
    rf"{_HIDDEN}+"
    rf"|(?:(?<!\s)\s+)?[\[({{<]\s*(?:(?P<at>{_AT})|(?P<dot>{_DOT}))\s*[\])}}>]\s*"
    rf"|(?<![ ])[ ]+(?P<plain_at>{_AT})[ ]+(?=[\w-]+(?:[ ]+dot[ ]+|\s*[\[({{<]\s*(?:{_DOT}))[\w-])"
    rf"|(?<![ ])[ ]+(?P<plain_dot>dot)[ ]+(?=[\w-])"
    rf"|(?<!\w)(?P<plus>plus)[ ]+(?=(?:{_WORDS}|[0-9])(?!\w))"
    rf"|(?<!\w)(?P<digit>{_WORDS})(?!\w)(?:[ -]+(?=(?:{_WORDS}|[0-9])(?!\w)))?", re.IGNORECASE)


class _Fold(dict):
    """Maps a character to the ASCII one it imitates, else to itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = _LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Cf":
            plain = _HIDDEN
        elif unicodedata.decimal(char, None) is not None:
            plain = str(unicodedata.decimal(char))
        self[code] = plain if len(plain) == 1 and (plain.isascii() or plain == _HIDDEN) else char
        return self[code]


_FOLD = _Fold()


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of leftmost, non-overlapping matches per kind."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            free = host.end()
            spans.append((start, 0, free))
        at = text.find("@", at + 1)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return spans


def _rewrite(match: re.Match) -> str:
    if match["at"] or match["plain_at"]:
        return "@"
    if match["dot"] or match["plain_dot"]:
        return "."
    if match["plus"]:
        return "+"
    return _DIGIT.get(match["digit"].lower(), match["digit"]) if match["digit"] else ""


def _touches(starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether one of the ordered, disjoint spans overlaps the span from ``start`` to ``end``."""
    next_one = bisect_right(ends, start)
    return next_one < len(starts) and starts[next_one] < end


def _merged(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover."""
    starts, ends = [], []
    for start, _, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _disguised_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows, as spans of ``text``."""
    folded = text if text.isascii() else text.translate(_FOLD)
    parts, here, size = [], 0, 0
    out_starts, out_ends, starts, ends = [0], [0], [0], [0]  # of each rewritten piece
    for match in _DISGUISE.finditer(folded):
        new = _rewrite(match)
        parts += [folded[here:match.start()], new]
        size += match.start() - here
        out_starts.append(size)
        size += len(new)
        out_ends.append(size)
        starts.append(match.start())
        ends.append(match.end())
        here = match.end()
    if not parts and folded == text:
        return []  # nothing was rewritten
    parts.append(folded[here:])

    def source(place: int, last: bool) -> int:
        k = bisect_right(out_starts, place) - 1
        if place < out_ends[k]:
            return ends[k] - 1 if last else starts[k]
        return ends[k] + place - out_ends[k]

    found, plain = [], _merged(taken)
    for out_start, kind, out_end in _plain_spans("".join(parts)):
        start, end = source(out_start, False), source(out_end - 1, True) + 1
        while end > start + 1 and folded[end - 1] in " \t\n\r-":
            end -= 1  # a separator that went with the last digit
        changed = folded[start:end] != text[start:end] or _touches(starts, ends, start, end)
        if changed and not _touches(*plain, start, end):
            found.append((start, kind, end))
    return found


def personal_data(text: str | None) -> list[dict]:
    """All spans of one text by start, then kind; offsets count code points, ends are exclusive."""
    if not text:
        return []
    plain = _plain_spans(text)
    spans = [(*span, False) for span in plain]
    spans += [(*span, True) for span in _disguised_spans(text, plain)]
    return [{"kind": KINDS[kind], "start": start, "end": end, "disguised": disguised}
            for start, kind, end, disguised in sorted(spans)]


def personal_spans(text: Column | str) -> Column:
    """Column of ``personal_data`` spans; a null or empty text has none.

    Emails need a dot in the host, IP parts are at most 255, cards have 14 to
    19 digits that pass the Luhn test and phones start with ``+`` and have 10
    to 15 digits.  A disguised identifier never overlaps a plain one.
    """
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(personal_data)
    return F.pandas_udf(find, SPAN_TYPE)(text)
