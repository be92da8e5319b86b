"""Section classification jobs: features, training, prediction and evaluation.

The model trained from the archive under ``base_dir`` is saved under the
shared folder, in a folder derived from ``base_dir``, so that prediction and
evaluation of the same archive find it; each training run saves a new
version beside the earlier ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quire.functions.text import article_text as text_of
from quire.ml import section_model as sm
from quire.session import stable_dir, use_utc
from quire.sources.tables import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return sm.documents(read_table(spark, base_dir, "articles"))


def default_model_root(spark: SparkSession, base_dir: str) -> str:
    return stable_dir(spark, "section_model", base_dir)


def saved_model_dir(spark: SparkSession, base_dir: str, model_root: str | None) -> str:
    """The latest saved model for this archive, training one when there is none."""
    root = model_root or default_model_root(spark, base_dir)
    path = sm.latest_model_path(spark, root)
    if path is None:
        path = sm.fit_section_model(_docs(spark, base_dir), root)
    return path


def article_text(spark, base_dir) -> DataFrame:
    """Model input text of every article row: headline, one space, lead paragraph."""
    articles = read_table(spark, base_dir, "articles")
    return articles.select("article_id", "section_name", text_of().alias("text"))


def tfidf_terms(spark, base_dir) -> DataFrame:
    """TF-IDF weight of every word of every article, normalised per article."""
    use_utc(spark)
    return sm.tfidf_terms(read_table(spark, base_dir, "articles"))


def train_section_model(spark, base_dir, model_root: str | None = None,
                        classifier: str = "naive_bayes") -> DataFrame:
    """Fit the section model on the training split and save it; returns labels and counts.

    ``classifier`` picks naive Bayes (the default) or a one-vs-rest linear SVM.
    """
    path = sm.fit_section_model(_docs(spark, base_dir),
                                model_root or default_model_root(spark, base_dir),
                                classifier)
    return spark.read.parquet(sm.label_counts_path(path))


def predict_sections(spark, base_dir, model_root: str | None = None) -> DataFrame:
    """Predicted section of every article, with id, headline, lead and actual section."""
    model = PipelineModel.load(saved_model_dir(spark, base_dir, model_root))
    return sm.predict(model, _docs(spark, base_dir)).drop("split")


def section_model_evaluation(spark, base_dir, model_root: str | None = None) -> DataFrame:
    """Train and test accuracy of the saved model against the majority-class baseline."""
    path = saved_model_dir(spark, base_dir, model_root)
    predictions = sm.predict(PipelineModel.load(path), _docs(spark, base_dir))
    counts = spark.read.parquet(sm.label_counts_path(path))
    return sm.evaluate(predictions, counts).select("split", "n", "accuracy",
                                                  "majority_accuracy")
