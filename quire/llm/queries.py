"""Jobs that apply the text and vector operators to whole stored tables.

Each takes ``(spark, base_dir)`` and returns one row per document, piece or
match, with short digests where the operator itself returns texts or ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.llm.boilerplate_lines import remove_widespread_lines
from quire.llm.infilling import fill_in_middle, restored
from quire.llm.language_network import fit_languages, predicted_language
from quire.llm.line_labels import fit_line_field, label_lines
from quire.llm.metric_search import top_inner_products
from quire.llm.personal_data import KINDS, personal_spans
from quire.llm.pivotal_mixing import mixed_copies
from quire.llm.proportional_shards import shard_proportionally
from quire.llm.quality_classifier import fit_quality, quality_score
from quire.llm.samples import remainder
from quire.llm.signature_join import similar_groups
from quire.llm.slack_packing import pack_documents
from quire.llm.web_archive import read_archive, write_archive
from quire.session import new_run_dir

GOOD_QUALITY = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level BPE in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: plain identifiers counted and digested, and all spans."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = table(spark, base_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(plain), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut and packed into windows of 1024 tokens; ids appear as their CRC-32."""
    return pack_documents(table(spark, base_dir, "documents"), ranks_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts and equal mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_proportionally(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the source mixture takes."""
    return mixed_copies(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return similar_groups(table(spark, base_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur on many sources."""
    return remove_widespread_lines(table(spark, base_dir, "documents"))


def line_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule figures of every document, and whether its content lines carry it."""
    docs = table(spark, base_dir, "documents")
    return label_lines(docs, fit_line_field(docs, table(spark, base_dir, "labels")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without the fifth that is held out."""
    held_out = remainder("doc_id", 5) == 0
    docs = table(spark, base_dir, "documents")
    machine = fit_quality(docs, table(spark, base_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(machine).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter that is held out."""
    held_out = remainder("doc_id", 4) == 2
    docs = table(spark, base_dir, "documents")
    network = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding, against all rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, base_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 100 = 0"), 10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged around a missing middle; output and restored text appear as digests."""
    return fill_in_middle(table(spark, base_dir, "documents")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to a web archive in the shared folder and read back from there."""
    path = new_run_dir(spark, "web_archive")
    write_archive(table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
