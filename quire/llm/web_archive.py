"""Writes web pages as WARC archives and reads archives back, large files in parallel.

A record starts with ``WARC/1.``, but a page may hold the same characters.
Reading therefore checks boundaries:

1. tasks cut their block of a file at each ``WARC/1.`` and note, for each
   candidate record, where its length says that the next one starts;
2. within a block, the candidates are chained up to the first successor outside it;
3. pointer jumping from the file's start over these long hops finds the place
   where the true chain enters each block, in a few rounds;
4. from there every true record of the block follows.  What begins at any other
   candidate is part of a payload and is put back into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quire.llm.joins import counted

MAGIC = "WARC/1."
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SALTS = 16

def first_copies(pages: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``(id, digest, original)`` for each row whose digest also has a row with a smaller id, ``original``.

    A digest may belong to many rows, so these are spread over ``SALTS`` tasks.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(digest_col).alias("digest"))
    shared = (rows.groupBy("digest").agg(F.min("id").alias("original"), F.max("id").alias("last"))
              .where("original < last").select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
            .join(shared, ["digest", "salt"]).where("original < id").select("id", "digest", "original").distinct())


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  text_col: str = "html", revisit_bytes: int = 100) -> None:
    """Write one WARC/1.1 record per row of ``pages`` to uncompressed files in the new folder ``path``.

    The payload is the text in UTF-8 behind a short HTTP header; a null text
    is empty.  Of equal payloads of at least ``revisit_bytes`` bytes, only those
    with the least id are stored, as ``response``.  The others become
    ``revisit`` records, which refer to it.  A null url gives no target, and a
    null id is never the least.  White space in urls is percent-encoded.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("text"),
                        F.octet_length(text).alias("bytes"), F.sha2(text, 256).alias("digest"))
    copies = first_copies(rows.where(F.col("bytes") >= revisit_bytes), "id", "digest")
    rows = rows.join(counted(copies), ["id", "digest"], "left")

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(">"))

    url = F.col("url")
    for char, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A"), (MAGIC, MAGIC.replace("/", "%2F"))):
        url = F.replace(url, F.lit(char), F.lit(code))
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(BREAK))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": name("id"), "WARC-Date": now,
        "WARC-Target-URI": url, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(revisit, PROFILE), "WARC-Refers-To": F.when(revisit, name("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))}
    lines = [F.concat(F.lit(f"{key}: "), value.cast("string")) for key, value in headers.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit(f"{MAGIC}1"), *lines), F.lit(BREAK), http,
                      F.when(revisit, "").otherwise(F.col("text")))
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``at``, each piece's byte offset in its block, to rows in file order."""
    before, reached = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block = (batch[name].to_numpy() for name in ("file", "block"))
        steps = batch["size"].to_numpy() + len(MAGIC)
        ends = np.cumsum(steps)
        new = np.append((file[0], block[0]) != before, (file[1:] != file[:-1]) | (block[1:] != block[:-1]))
        start = np.maximum.accumulate(np.where(new, np.arange(new.size), 0))
        at = ends - steps - (ends - steps)[start]
        at[np.cumsum(new) == 0] += reached
        before, reached = (file[-1], block[-1]), int(at[-1] + steps[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "at"])


def _pieces(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """The text between one ``WARC/1.`` and the next, with its file, block and byte offset in the block."""
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.octet_length("value").cast("long").alias("size"), *columns)
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(_with_places, f"{schema}, at long")


def _hops(page: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a block, the first successor outside the block and the last record before it.

    ``exit`` is -1 if the chain ends within the block.
    """
    page = page[page["next"].notna()].sort_values("place", ascending=False)
    stop, found = page["stop"].max(), {}
    for place, after in zip(page["place"].tolist(), page["next"].astype("int64").tolist()):
        found[place] = (after, place) if after >= stop else found.get(after, (-1, place))
    hops = pd.DataFrame([(place, *hop) for place, hop in found.items()], columns=["place", "exit", "last"])
    return hops.assign(file=page["file"].max(), block=page["block"].max())


def _owners(page: pd.DataFrame) -> pd.DataFrame:
    """The record that each piece of a block belongs to, where it isn't a record of its own; -1 for none."""
    page = page.sort_values("place")
    entry, owner = page[["entry", "owner"]].iloc[0].fillna(-1).astype("int64")
    owners = []
    for place, after in zip(page["place"].tolist(), page["next"].fillna(-1).astype("int64").tolist()):
        if place == entry:
            owner, entry = place, after
        owners.append(owner)
    page = page.assign(owner=owners)
    return page.loc[page["owner"] != page["place"], ["file", "place", "owner"]]


def _entries(hops: DataFrame) -> DataFrame:
    """The hops on the chain from each file's start, by pointer jumping."""
    first = F.lit(len(MAGIC)).cast("long")
    doors = hops.select("file", F.col("exit").alias("place")).union(hops.select("file", first)).distinct()
    hops = hops.join(doors, ["file", "place"]).checkpoint()
    reached = hops.where(F.col("place") == first).select("file", "place")
    jumps = hops.select("file", "place", F.col("exit").alias("to")).join(
        hops.select("file", F.col("place").alias("to")), ["file", "to"])
    before = 0
    while (size := reached.count()) > before:
        before = size
        landed = reached.join(jumps, ["file", "place"]).select("file", F.col("to").alias("place"))
        reached = reached.union(landed).distinct().checkpoint()
        further = jumps.select("file", F.col("place").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "place", F.col("further").alias("to")).checkpoint()
    return hops.join(reached, ["file", "place"])


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """``(headers, body)`` of every record in the uncompressed WARC files under ``path``.

    ``headers`` is the text up to the blank line, without ``WARC/1.``; ``body``
    is binary.  Each file must start with a record.  What follows a record of
    wrong length is not a record, and a record cut off by the end of the file
    is left out.  Headers must not hold ``WARC/1.`` themselves.
    """
    headers = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(headers, r"(?i)\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", 1).try_cast("long")
    step = F.octet_length(headers) + 2 * len(BREAK) + length + len(MAGIC)
    pieces = _pieces(spark, path, step.alias("step")).checkpoint()
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = pieces.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(MAGIC)).alias("total"))
    blocks = blocks.withColumn("stop", F.sum("total").over(in_file)).withColumn("base", F.col("stop") - F.col("total"))
    blocks = counted(blocks.drop("total"))

    place = F.col("base") + F.col("at")
    steps = pieces.join(blocks, ["file", "block"]).select("file", "block", "stop", place.alias("place"), (place + F.col("step")).alias("next"))
    hops = steps.groupBy("file", "block").applyInPandas(_hops, "file long, block long, place long, exit long, last long").checkpoint()
    entered = blocks.join(_entries(hops).select("file", "block", F.col("place").alias("entry"), "last"), ["file", "block"], "left")
    # A record that began in an earlier block reaches up to this block's first one.
    owner = F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    entered = entered.select("file", "block", "entry", owner.alias("owner"))
    inner = (steps.join(entered, ["file", "block"]).groupBy("file", "block")
             .applyInPandas(_owners, "file long, place long, owner long").where(F.col("place") > 0).checkpoint())
    parts = counted(inner.union(inner.where("owner > 0").select("file", "owner", "owner").distinct()))

    texts = (_pieces(spark, path, F.col("value").cast("binary").alias("value")).join(blocks, ["file", "block"])
             .select("file", place.alias("place"), "value").where("place > 0")
             .join(parts, ["file", "place"], "left"))
    cut = (texts.where("owner > 0").groupBy("file", "owner")
           .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("pieces"))
           .select(F.array_join(F.transform("pieces", lambda p: p["value"].cast("string")), MAGIC).cast("binary").alias("value")))
    records = texts.where("owner is null").select("value").union(cut).select(F.col("value").cast("string").alias("value"), F.col("value").alias("data"))
    return (records.select(headers.alias("headers"), length.alias("length"), "data")
            .select("headers", "length", F.expr(f"substring(data, octet_length(headers) + {len(BREAK) + 1}, cast(length as int))").alias("body"))
            .where(F.octet_length("body") == F.col("length")).select("headers", "body"))


def header(name: str, headers: Column | str = "headers") -> Column:
    """The value of one header line; null if there is none."""
    return F.nullif(F.regexp_extract(headers, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages that ``write_archive`` stored under ``path``, one row per record.

    Returns ``page``, the id as text, ``url``, ``record_type``, ``refers_to``,
    the id of the record that a revisit points to, ``payload_bytes`` and
    ``payload_digest`` of the whole payload, and ``payload``, which is null for
    revisits.  Size and digest are taken from the payload itself where it is
    stored, else from the headers.
    """
    body = F.col("body").cast("string")
    http = F.substring_index(body, BREAK, 1)

    def page(name: str) -> Column:
        return F.nullif(F.url_decode(F.regexp_extract(header(name), "^<urn:page:(.*)>$", 1)), F.lit(""))

    kind = header("WARC-Type")
    payload = F.when(kind == "response", F.expr(f"substring(body, octet_length(substring_index(cast(body as string), '\\r\\n\\r\\n', 1)) + {len(BREAK) + 1})"))
    return archive_records(spark, path).select(
        page("WARC-Record-ID").alias("page"), header("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), header("Content-Length", http).cast("long").alias("stated"),
        F.regexp_replace(header("WARC-Payload-Digest"), "^sha256:", "").alias("digest"), payload.alias("payload")).select(
        "page", "url", "record_type", "refers_to",
        F.coalesce(F.octet_length("payload").cast("long"), "stated").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "payload")
