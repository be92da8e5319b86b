"""The trained models: held-out accuracy on made-up texts, and exact parts by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from quire.llm.language_network import ByteNetwork, fit_languages, predicted_language
from quire.llm.line_labels import FEATURES, LineField, fit_line_field, label_lines, rule_figures
from quire.llm.quality_classifier import BUCKETS, FIGURES, FactorisationMachine, fit_quality, quality_score

ODD = [(900, None, None), (901, "", None), (902, " \n\t\n ", None), (903, "1 2 3", None), (904, "x" * 300_000, None),
       (905, "word " * 50_000, None), (905, "word " * 50_000, None), (None, "null id", None)]


def _texts(count, seed):
    """Made-up sentences, every third one spoiled with signs (label 0)."""
    pick = random.Random(seed)
    rows = []
    for key in range(count):
        words = ["".join(pick.choice(["an", "re", "tion", "the", "st", "ou"]) for _ in range(pick.randint(1, 4))) for _ in range(60)]
        good = key % 3 > 0
        lines = [" ".join(words[k:k + 10]) + "." for k in range(0, 60, 10)]
        rows.append((key, "\n".join(lines) if good else "\n".join(x.replace(" ", "*** | ") for x in lines), int(good)))
    return rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(_texts(240, 1) + ODD, "doc_id long, text string, quality int").cache()


def test_quality_on_texts_held_out(spark, texts):
    machine = fit_quality(texts.select("doc_id", "text"), texts.where("doc_id < 120").select("doc_id", "quality"))
    found = texts.select("doc_id", "quality", quality_score(machine).alias("score")).collect()
    assert len(found) == 240 + len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["quality"] is not None and r["doc_id"] >= 120]
    assert sum((r["score"] >= 0.5) == r["quality"] for r in held) >= 0.95 * len(held)
    nothing = fit_quality(texts.limit(0).select("doc_id", "text"), texts.select("doc_id", "quality"))
    assert texts.select(quality_score(nothing)).first()[0] == 0.5


def test_linear_time_score_equals_the_sum_over_pairs():
    random_values = np.random.default_rng(3)
    size = BUCKETS + FIGURES
    machine = FactorisationMachine(0.1, random_values.normal(size=size), random_values.normal(size=(size, 4)) / 4)
    places, values = np.arange(7) * 5, random_values.normal(size=7)
    pairs = sum(machine.factors[places[i]] @ machine.factors[places[j]] * values[i] * values[j] for i in range(7) for j in range(i))
    logit = 0.1 + machine.weights[places] @ values + pairs
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_viterbi_finds_the_best_of_all_labellings():
    random_values = np.random.default_rng(4)
    for _ in range(50):
        field = LineField(random_values.normal(size=(FEATURES, 2)), random_values.normal(size=(2, 2)))
        lines = random_values.normal(size=(6, FEATURES))

        def total(labels):
            return (sum(lines[k] @ field.weights[:, x] for k, x in enumerate(labels))
                    + sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
        assert tuple(field.decode(lines)) == max(product((0, 1), repeat=6), key=total)


def _figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({k + j for k, w in enumerate(windows) if w in twice for j in range(5)})}


def test_rule_figures_equal_plain_counts():
    pick = random.Random(5)
    for _ in range(300):
        text = "".join(pick.choice(["a", "b ", "é# ", "\n", "\t", "c d e f g ", " ", "\r", "|"]) for _ in range(pick.randint(0, 60)))
        assert rule_figures(text)[0] == _figures(text), repr(text)


def test_content_lines_decide_what_is_kept(spark, texts):
    docs = texts.select("doc_id", "text")
    field = fit_line_field(docs, texts.where("doc_id < 120").select("doc_id", "quality"))
    found = {r["doc_id"]: r for r in label_lines(docs, field).collect()}
    held = [(key, good) for key, _, good in _texts(240, 1) if key >= 120]
    assert sum(found[key]["kept"] == bool(good) for key, good in held) >= 0.95 * len(held)
    assert not any(found[key]["kept"] for key in (900, 901, 902, 903, 904, 905))
    assert label_lines(docs.limit(0), field).count() == 0


def test_field_learns_from_whole_texts(spark):
    # Made-up texts: the bad ones begin like the good ones and turn to junk after 250 lines.
    clean, junk = "These are plain words on a line.", "*** | ### | buy $$$ | ***"
    good = [(k, "\n".join(f"{clean} {k} {j}" for j in range(300)), 1) for k in range(10)]
    bad = [(k, "\n".join(f"{clean if j < 250 else junk} {k} {j}" for j in range(1500)), 0) for k in range(10, 20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    field = fit_line_field(docs, docs)
    lines = rule_figures("\n".join(f"{junk} {j}" for j in range(20)))[1]
    assert not field.decode(lines).any()
    assert field.decode(rule_figures(good[0][1])[1]).all()


def test_languages_held_out(spark):
    pick = random.Random(7)
    parts = {"aa": ["ka", "to", "mi "], "bb": ["sch", "ung", "er "], "cc": ["é", "eau", "le "]}  # made-up languages
    rows = [(k, "".join(pick.choice(parts[lang]) for _ in range(pick.choice([30, 300]))), lang)
            for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string")
    network = fit_languages(docs.where("doc_id < 90"))
    found = docs.select("doc_id", "lang", predicted_language(network).alias("p")).select("doc_id", "lang", "p.*").toPandas()
    found.columns = ["doc_id", "truth", "lang", "score"]
    assert len(found) == len(rows) + len(ODD) and found["score"].between(0, 1).all()
    held = found[(found["doc_id"] >= 90) & found["truth"].notna()]
    assert (held["truth"] == held["lang"]).mean() >= 0.95
    assert set(found[found["doc_id"].isin([900, 901, 902, 903])]["lang"]) == {"und"}
    assert fit_languages(docs.limit(0)).predict(["text"]) == [("und", 0.0)]


def test_pooling_equals_sliding_filters():
    network = ByteNetwork(["a", "b"])
    window = np.random.default_rng(1).integers(0, 256, (1, 256), dtype=np.uint8)
    letters = network.embedding[window[0]]
    plain = [max(0.0, max(np.sum(letters[k:k + len(bank)] * bank[:, :, f]) for k in range(257 - len(bank))))
             for bank in network.filters for f in range(bank.shape[2])]
    assert network.pooled(window)[0, :-1] == pytest.approx(plain, abs=1e-4)
