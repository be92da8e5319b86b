"""Section model: exact TF-IDF weights, held-out accuracy and prediction labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.ml import section_model
from quire.plans import models
from quire.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")


def brute_tfidf(articles):
    """TF-IDF rows computed with plain Python over the stored rows."""
    texts = {}
    for r in articles:
        if r.headline is None or r.headline.main is None or r.lead_paragraph is None:
            continue
        text = f"{r.headline.main} {r.lead_paragraph}"
        key = (text, r.headline.main, r.lead_paragraph)
        if r.article_id not in texts or key < texts[r.article_id]:
            texts[r.article_id] = key
    tfs = {a: Counter(w.lower() for w in WORD.findall(t[0])) for a, t in texts.items()}
    df = Counter(w for c in tfs.values() for w in c)
    n = len(tfs)
    out = {}
    for a, c in tfs.items():
        raw = {w: k * math.log((n + 1) / (df[w] + 1)) for w, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for w, v in raw.items():
            out[(a, w)] = (c[w], df[w], v / norm if norm > 0 else v)
    return out


def small_articles(spark):
    """Articles made up for the tests: a repeated id, repeated words, no words and no lead."""
    rows = [(f"a{k}", (f"Word{k} the THE",), " ".join(f"w{j}" for j in range(k % 7)) + " end") for k in range(30)]
    rows += [("a1", ("A later copy",), "of the text"), ("blank", ("-",), "..."), ("none", ("Only a headline",), None)]
    return spark.createDataFrame(rows, "article_id string, headline struct<main:string>, lead_paragraph string")


@pytest.mark.parametrize("common", [5, 250_000])
def test_tfidf_with_few_and_many_common_words(spark, monkeypatch, common):
    monkeypatch.setattr(section_model, "COMMON_TERMS", common)
    articles = small_articles(spark)
    got = {(r.article_id, r.term): (r.tf, r.df, r.weight) for r in section_model.tfidf_terms(articles).collect()}
    want = brute_tfidf(articles.collect())
    assert got.keys() == want.keys()
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures)


def test_tfidf_term_rows_stay_with_their_article(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = section_model.tfidf_terms(small_articles(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 1


def test_tfidf_matches_python(spark, odd):
    got = {(r.article_id, r.term): (r.tf, r.df, r.weight)
           for r in models.tfidf_terms(spark, odd).collect()}
    want = brute_tfidf(read_table(spark, odd, "articles").collect())
    assert got.keys() == want.keys()
    for key, (tf, df, w) in want.items():
        assert got[key][:2] == (tf, df)
        assert math.isclose(got[key][2], w, rel_tol=1e-9, abs_tol=1e-12)


def test_model_beats_majority_on_held_out(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/model"
    trained = models.train_section_model(spark, sf001, root)
    labels = {r.label for r in trained.collect()}
    assert all(lab == lab.strip() for lab in labels)
    scores = {r.split: r for r in models.section_model_evaluation(spark, sf001, root).collect()}
    assert scores["test"].accuracy >= 0.8
    assert scores["test"].accuracy > scores["test"].majority_accuracy
    predicted = models.predict_sections(spark, sf001, root)
    assert predicted.filter(~F.col("predicted").isin(list(labels))).count() == 0
    n_docs = predicted.count()
    assert n_docs == predicted.select("article_id").distinct().count()


def test_linear_svm_option_beats_majority_on_held_out(spark, scratch_dir, monkeypatch):
    from tests.conftest import data_dir
    monkeypatch.setattr(section_model, "SVM_MAX_ITER", 5)
    articles = read_table(spark, data_dir("sf0.01"), "articles")
    names = [r[0] for r in articles.groupBy("section_name").count().where("section_name is not null")
             .orderBy(F.desc("count"), "section_name").limit(3).collect()]
    base = f"{scratch_dir}/three_sections"  # one binary model is fitted per section
    articles.where(F.col("section_name").isin(names)).write.parquet(f"{base}/articles.parquet")
    root = f"{scratch_dir}/svm"
    labels = {r.label for r in
              models.train_section_model(spark, base, root, classifier="linear_svm").collect()}
    scores = {r.split: r for r in models.section_model_evaluation(spark, base, root).collect()}
    assert scores["train"].accuracy >= 0.9
    assert scores["test"].accuracy > scores["test"].majority_accuracy
    predicted = models.predict_sections(spark, base, root)
    assert predicted.filter(~F.col("predicted").isin(list(labels))).count() == 0


def test_unknown_classifier_is_refused(spark, scratch_dir, odd):
    import pytest
    with pytest.raises(ValueError):
        models.train_section_model(spark, odd, f"{scratch_dir}/none", classifier="forest")


def test_archives_have_model_folders_of_their_own(spark):
    long = "/data/" + "x" * 200
    roots = {models.default_model_root(spark, path) for path in ("/data/a_b", "/data/a/b", long + "/1/a", long + "/2/a")}
    assert len(roots) == 4
    assert models.default_model_root(spark, "/data/a/") == models.default_model_root(spark, "/data/a")
