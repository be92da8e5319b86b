"""Personal data spans.  All identifiers here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from quire.llm.personal_data import personal_data, personal_spans


def _plain(text):
    """The plain rules written as regular expressions."""
    found = []
    for match in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((match.start(), "email", match.end()))
    for match in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), "ip", match.end()))
    for match in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in match[0] if d.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
            found.append((match.start(), "card", match.end()))
    for match in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), "phone", match.end()))
    return sorted(found, key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[1])))


def test_plain_identifiers_match_the_patterns():
    pick = random.Random(1)
    parts = ["a.b", "@", "@@", "mail", ".", "com", " ", "-", "1", "25", "300", "+", "(", "4111 1111 1111 1111", "é", "\n",
             "10.0.0.1", "+49 (30) 1234567"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 14)))
        spans = [(s["start"], s["kind"], s["end"]) for s in personal_data(text) if not s["disguised"]]
        assert spans == _plain(text), text


@pytest.mark.parametrize("text, kind, source", [
    ("write to ann (at) mail (dot) example (dot) org now", "email", "ann (at) mail (dot) example (dot) org"),
    ("write to ann at example dot org now", "email", "ann at example dot org"),
    ("аnn@examрle.org", "email", "аnn@examрle.org"),
    ("call plus four nine three zero one two three four five six seven, thanks", "phone",
     "plus four nine three zero one two three four five six seven"),
    ("host ten or one nine two dot one six eight dot one dot nine.", "ip", "one nine two dot one six eight dot one dot nine"),
    ("card ４１１１ １１１１ １１１１ １１１１ ok", "card", "４１１１ １１１１ １１１１ １１１１"),
    ("ann​@exam​ple.org", "email", "ann​@exam​ple.org"),
    ("192.168.one.1", "ip", "192.168.one.1"),
    ("4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
    ("+1 555 86 nine 530 12", "phone", "+1 555 86 nine 530 12"),
    ("plus 1 555 86 9530 12", "phone", "plus 1 555 86 9530 12"),
    ("one.two.three.four", "ip", "one.two.three.four"),
    ("ann@fünf.org", "email", "ann@fünf.org")])
def test_disguised_identifiers_map_back_to_the_source(text, kind, source):
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data(text) if s["disguised"]] == [(kind, source)]


def test_ordinary_prose_has_none():
    assert personal_data("Meet me at noon. One or two of the nine dots at the point are red; six seven eight.") == []


@pytest.mark.parametrize("text, count", [
    (" " * 1_000_000, 0), (" \t\n" * 300_000 + "(at)", 0), ("( " * 300_000, 0), (" at x" * 200_000, 0), ("one - " * 200_000, 0),
    ("10.0.0.1 one, " * 100_000, 100_000), ("10.0.0.1 1.2.3.four, " * 30_000, 60_000), ("ann@a.org " * 100_000, 100_000)])
def test_time_grows_with_the_length(text, count):
    begin = time.perf_counter()
    assert len(personal_data(text)) == count
    assert time.perf_counter() - begin < 20


def test_odd_rows(spark):
    rows = [("x" * 300_000 + "@", 1), (None, 2), ("", 3), ("7" * 200_000, 4), ("a@b.c", 5), ("a@b.c", 5)]
    found = spark.createDataFrame(rows, "text string, spans int").select("spans", personal_spans("text").alias("found"))
    assert {r[0]: len(r[1]) for r in found.collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}
    assert found.limit(0).count() == 0
