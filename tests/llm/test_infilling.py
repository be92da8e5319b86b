"""Rearranged texts against a text-by-text version, and the way back."""

from __future__ import annotations

import hashlib
import re

from quire.llm import infilling
from quire.llm.infilling import fill_in_middle, restored


def expected(key, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return key, len(units), "plain", text, None, None
    if draws[3] % 100 < suffix_first:
        return key, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return key, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


# Made-up texts: line breaks of all kinds, markers and parts of them, letters of several bytes.
TEXTS = [None, "", "\n", "\n\n\n", "one", "one\n", "one\ntwo\r\nthree", "été\n日本\n\n🙂 x", "a<P>b\nc", "<P\n>S>\n<", "x\n<M>",
         " \n\t\n \x0b \x85 \u2028 z", "line\n" * 5000, "no break " * 5000, "\\d$1\n$0\n"]


def test_equals_cutting_each_text(spark, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", 50)
    rows = [(k, TEXTS[k % len(TEXTS)], "x", 0) for k in range(150)] + [(None, "a\nb\nc\n", "x", 0), (7, "a\nb", "x", 1), (7, "a\nb", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, draw_1 int")
    for percent, suffix_first in ((100, 50), (60, 0)):
        found = fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first).select("*", restored().alias("back")).collect()
        want = [expected(r[0], r[1], percent, suffix_first) for r in rows]
        assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted(want, key=repr)
        assert sorted(r["back"] for r in found) == sorted(r[1] or "" for r in rows)
    assert {r["form"] for r in fill_in_middle(docs).collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
