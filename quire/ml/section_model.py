"""Predicting an article's section from its headline and lead paragraph.

Documents are the distinct article ids with a model text (headline, one
space, lead paragraph).  The label is the section name with surrounding white
space removed.  Articles whose id ends in ``e`` or ``f`` are held out for
testing; the model is fitted on the rest.

Features are TF-IDF vectors of the lower-cased words of the text, L2
normalised per article.  The default classifier is a multinomial naive
Bayes model: fitting it is one aggregation over the training vectors, so its
cost grows linearly with the data and it needs no iterations.  A one-vs-rest
linear support vector machine (``classifier="linear_svm"``) is the
alternative: one binary model per section, each a fixed number of
distributed passes, with several sections fitted at once.  Words are hashed
into ``WORD_COLUMNS`` columns: every word counts, and the model's size does not
depend on the archive.

``tfidf_terms`` computes the same weights as rows, with DataFrame operations.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes, OneVsRest
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, Normalizer,
                                RegexTokenizer, StringIndexer)
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quire.functions.text import WORD_PATTERN, article_text, trimmed, words
from quire.session import shared_dir

# Columns of the hashed word vectors; the model has this many weights per section.
WORD_COLUMNS = 1 << 17
SMOOTHING = 0.1
# One-vs-rest linear SVM: passes per section, regularisation, and sections
# fitted concurrently.
SVM_MAX_ITER = 50
SVM_REG_PARAM = 1e-4
SVM_PARALLELISM = 4
# Words whose document frequencies are sent to every task, some 100 bytes each.
COMMON_TERMS = 250_000
# Characters of text whose words are counted in one task.
PART_CHARS = 4_000_000
CLASSIFIERS = ("naive_bayes", "linear_svm")
TEST_ID_SUFFIX = "[ef]$"


def documents(articles: DataFrame) -> DataFrame:
    """One row per article id with text: headline, lead, label and split.

    When copies of an id differ, the copy with the least (text, headline,
    lead, label) is used, so the choice is deterministic.
    """
    text = article_text()
    label = trimmed("section_name")
    rows = (articles.select("article_id", text.alias("text"),
                            F.col("headline.main").alias("headline"), "lead_paragraph",
                            label.alias("label"))
            .filter(F.col("text").isNotNull()))
    one = (rows.groupBy("article_id")
           .agg(F.min(F.struct("text", "headline", "lead_paragraph", "label")).alias("d"))
           .select("article_id", "d.*"))
    split = F.when(F.col("article_id").rlike(TEST_ID_SUFFIX), F.lit("test")) \
             .otherwise(F.lit("train"))
    return one.withColumn("split", split)


def tfidf_terms(articles: DataFrame) -> DataFrame:
    """TF-IDF weight of every (article, word), L2-normalised per article.

    ``weight = tf * ln((N + 1) / (df + 1))`` divided by the article's norm.
    The many term rows stay where their article lies: the texts are shuffled,
    in parts small enough to count and sort in memory, and document frequencies
    come to them.  Only words outside the ``COMMON_TERMS`` most frequent are joined
    by a shuffle.  Texts and document frequencies are checkpointed, which needs
    ``spark.checkpoint.dir``.
    """
    shared_dir(articles.sparkSession)
    docs = (articles.select("article_id", article_text().alias("text")).where("text is not null")
            .groupBy("article_id").agg(F.min("text").alias("text")).checkpoint())
    n_docs, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    each = docs.select("article_id", F.explode(F.array_distinct(words("text"))).alias("term"))
    frequencies = each.groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    common, rare = frequencies, F.lit(None).cast("array<struct<term:string,df:bigint>>")
    if frequencies.count() > COMMON_TERMS:
        common = frequencies.orderBy(F.desc("df"), "term").limit(COMMON_TERMS).checkpoint()
        others = (each.join(F.broadcast(common), "term", "left_anti").join(frequencies, "term")
                  .groupBy(F.col("article_id").alias("id")).agg(F.collect_list(F.struct("term", "df")).alias("rare")))
        docs = docs.join(others, F.col("article_id").eqNullSafe(F.col("id")), "left")
        rare = F.col("rare")
    # Each word of the text, then the rare ones once more with their document frequency.
    found = F.transform(words("text"), lambda w: F.struct(w.alias("term"), F.lit(None).cast("long").alias("df")))
    tf = (docs.repartition(1 + chars // PART_CHARS, "article_id")
          .select("article_id", F.inline(F.concat(found, F.coalesce(rare, F.array()))))
          .groupBy("article_id", "term").agg(F.count_if(F.col("df").isNull()).alias("tf"), F.max("df").alias("rare_df")))
    weighted = (tf.join(F.broadcast(common), "term", "left")
                .withColumn("df", F.coalesce("df", "rare_df"))
                .withColumn("raw", F.col("tf") * F.log((F.lit(n_docs + 1.0))
                                                       / (F.col("df") + 1.0))))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("article_id")))
    return weighted.select(
        "article_id", "term", "tf", "df",
        F.when(norm > 0, F.col("raw") / norm).otherwise(F.col("raw")).alias("weight"))


def _classifier(name: str):
    if name == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label_index",
                          modelType="multinomial", smoothing=SMOOTHING)
    if name == "linear_svm":
        svm = LinearSVC(maxIter=SVM_MAX_ITER, regParam=SVM_REG_PARAM, standardization=False)
        return OneVsRest(classifier=svm, featuresCol="features", labelCol="label_index",
                         parallelism=SVM_PARALLELISM)
    raise ValueError(f"classifier must be one of {CLASSIFIERS}, not {name!r}")


def _pipeline(classifier: str = "naive_bayes") -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_PATTERN,
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=WORD_COLUMNS),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        _classifier(classifier),
    ])


def fit_section_model(docs: DataFrame, model_root: str,
                      classifier: str = "naive_bayes") -> str:
    """Fit on the labelled training documents and save a new model version.

    The saved model maps predicted indexes back to section names (column
    ``predicted``); beside it, ``label_counts`` holds the training documents
    per label.  The training set is read once and kept for the fitting
    passes.  ``classifier`` is ``"naive_bayes"`` or ``"linear_svm"``.
    Returns the model's folder.
    """
    pipeline = _pipeline(classifier)
    train = (docs.filter((F.col("split") == "train") & F.col("label").isNotNull())
             .select("text", "label")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fitted = pipeline.fit(train)
        labels = fitted.stages[4].labelsArray[0]
        to_name = IndexToString(inputCol="prediction", outputCol="predicted",
                                labels=list(labels))
        path = model_path(model_root)
        PipelineModel(stages=[*fitted.stages, to_name]).write().save(path)
        (train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
         .write.parquet(label_counts_path(path)))
    finally:
        train.unpersist()
    return path


def label_counts_path(model_dir: str) -> str:
    """Training documents per label, saved beside a model."""
    return f"{model_dir}/label_counts"


def model_path(model_root: str) -> str:
    """A new, time-ordered folder under ``model_root`` for one saved model."""
    return f"{model_root}/model-{time.time_ns():020d}"


def latest_model_path(spark: SparkSession, model_root: str) -> str | None:
    """The most recently saved model under ``model_root``, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(model_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                   if s.isDirectory() and s.getPath().getName().startswith("model-")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "label_counts")))
    return f"{model_root}/{names[-1]}" if names else None


def predict(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Documents with their predicted section (always one of the training labels)."""
    scored = model.transform(docs.select("article_id", "text", "headline", "lead_paragraph",
                                         "label", "split"))
    return scored.select("article_id", "headline", "lead_paragraph",
                         F.col("label").alias("actual"), "predicted", "split")


def evaluate(predictions: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Accuracy and majority-class accuracy of the train and test splits.

    One pass over the predictions builds a (split, label) summary; the
    majority label (most training documents, ties to the smaller label) is
    one row, joined by label.
    """
    per_label = (predictions.filter(F.col("actual").isNotNull())
                 .groupBy("split", "actual")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("predicted") == F.col("actual")).alias("correct")))
    majority = (label_counts.orderBy(F.desc("n_train"), F.asc("label")).limit(1)
                .select(F.col("label").alias("actual"), F.lit(True).alias("is_majority")))
    # One row: a broadcast of a proven size, joined on the label.
    marked = per_label.join(F.broadcast(majority), "actual", "left")
    return marked.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.coalesce(F.sum(F.when(F.col("is_majority"), F.col("n"))), F.lit(0))
         / F.sum("n")).alias("majority_accuracy"))
