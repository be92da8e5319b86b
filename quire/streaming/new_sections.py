"""Predicting the section of new articles as their search files arrive.

The model trained on the archive is loaded once, when the stream starts.  Each
micro-batch parses its files, predicts from the articles' text alone and
appends the predictions to a table, once per batch across stops and restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.text import article_text, trimmed
from quire.plans.models import saved_model_dir
from quire.session import new_run_dir, use_utc
from quire.sources import landing
from quire.sources.tables import table_path
from quire.streaming.common import file_stream, read_committed, run_stream, write_batch
from quire.streaming.ingest import LANDING_SCHEMA

PREDICTION_SCHEMA = "file_name string, article_id string, headline string, actual string, predicted string"


def predict_new(model: PipelineModel, files: DataFrame) -> DataFrame:
    """One row per article with a text in the search files among ``files``, with its predicted section."""
    articles = landing.rows_for(landing.parse_landing(files), landing.SEARCH)
    texts = articles.select("file_name", "article_id", F.col("headline.main").alias("headline"),
                            trimmed("section_name").alias("actual"), article_text().alias("text"))
    return model.transform(texts.filter(F.col("text").isNotNull())).select(
        "file_name", "article_id", "headline", "actual", "predicted")


def start_new_sections(spark: SparkSession, source: str, model_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, poll_seconds: int | None = None,
                       max_files_per_trigger: int | None = None):
    """Start predicting for the landing files arriving under ``source``, with the model saved in ``model_dir``."""
    use_utc(spark)
    model = PipelineModel.load(model_dir)
    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda batch, number: write_batch(predict_new(model, batch), out_dir, number))
              .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now, poll_seconds)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All predictions that the stream has committed."""
    empty = spark.createDataFrame([], PREDICTION_SCHEMA)
    rows = read_committed(spark, out_dir, empty.schema)
    return empty if rows is None else rows.select(empty.columns)


def classify_new_articles(spark, base_dir, model_root: str | None = None) -> DataFrame:
    """Run the stream once over the stored landing files, training the archive's model if there is none."""
    run = new_run_dir(spark, "new_sections")
    start_new_sections(spark, table_path(base_dir, "landing_files"), saved_model_dir(spark, base_dir, model_root),
                       f"{run}/predictions", f"{run}/checkpoint")
    return read_predictions(spark, f"{run}/predictions")
