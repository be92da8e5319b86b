"""Streams: stopping, restarting and replaying a batch change nothing in the result."""

from __future__ import annotations

import glob
import json
import os
import re
import shutil

import pytest
from pyspark.sql import Window, functions as F

from quire.plans import ingest, plain_sql
from quire.streaming import ingest as landing_stream
from quire.streaming import keyword_counts, price_history, price_refresh
from quire.streaming.common import compact
from quire.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def write_chunks(df, order_col: str, n: int, work: str) -> list[str]:
    """Split ``df`` in ``n`` files by ``order_col``; return the file paths (not yet visible)."""
    # A test-sized table: one ordered window over it is fine here.
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n + 1):
        out = f"{work}/chunk{i}"
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        paths.append(glob.glob(f"{out}/part-*.parquet")[0])
    return paths


def publish(paths: list[str], source: str, start: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths, start):
        shutil.copy(p, f"{source}/f{i:03d}.parquet")


def forget_last_commit(checkpoint: str) -> None:
    """Make the next restart replay the last batch, as after a crash before its commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_landing_stream_restart(spark, sf001, scratch_dir):
    files = read_table(spark, sf001, "landing_files")
    chunks = write_chunks(files, "arrived_at", 4, f"{scratch_dir}/chunks")
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    publish(chunks[:2], source, 0)
    landing_stream.start_landing_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    forget_last_commit(ckpt)
    publish(chunks[2:], source, 2)
    landing_stream.start_landing_ingest(spark, source, out, ckpt, max_files_per_trigger=1)

    audit = landing_stream.read_output(spark, out, "audit")
    batch_audit = ingest.landing_file_audit(spark, sf001, f"{scratch_dir}/audit")
    assert_same_rows(spark_rows(audit.select(*batch_audit.columns)), spark_rows(batch_audit),
                     "audit")
    for job, table in ((ingest.load_archive_files, "archive"),
                       (ingest.load_search_files, "search_articles"),
                       (ingest.load_bestseller_files, "book_lists")):
        want = job(spark, sf001, f"{scratch_dir}/{table}")
        got = landing_stream.read_output(spark, out, table).select(*want.columns)
        assert_same_rows(spark_rows(got), spark_rows(want), table)


@pytest.mark.parametrize("snapshot_every", [1, 2, 10])
def test_price_stream_late_and_repeated_quotes(spark, sf001, scratch_dir, snapshot_every):
    quotes = read_table(spark, sf001, "price_quotes")
    prices = read_table(spark, sf001, "prices")
    # Arrival order is scrambled on purpose: chunks follow a hash, not time.
    chunks = write_chunks(quotes.withColumn("_h", F.xxhash64("quote_id")), "_h", 4,
                          f"{scratch_dir}/chunks")
    source, snaps, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/snaps", f"{scratch_dir}/ckpt"
    publish(chunks[:2], source, 0)
    price_refresh.start_price_refresh(spark, source, prices, snaps, ckpt, max_files_per_trigger=1,
                                      snapshot_every=snapshot_every)
    forget_last_commit(ckpt)
    publish(chunks[2:] + chunks[:1], source, 2)   # the first chunk is delivered again
    price_refresh.start_price_refresh(spark, source, prices, snaps, ckpt, max_files_per_trigger=1,
                                      snapshot_every=snapshot_every)
    got = price_refresh.current_prices(spark, snaps, prices)
    _, want = duckdb_rows(plain_sql("stream_price_refresh"), sf001)
    assert_same_rows(spark_rows(got), want, "prices")


def test_folder_stream_loads_each_file_once(spark, scratch_dir):
    folder, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(folder)

    def drop(name, docs):
        # Made-up archive files.
        with open(f"{folder}/{name}", "w") as f:
            json.dump({"response": {"docs": docs}}, f, indent=1)

    drop("a.json", [{"_id": "news://article/1"}, {"_id": "news://article/2"}])
    landing_stream.start_folder_ingest(spark, folder, "archives", out, ckpt)
    drop("b.json", {"_id": "news://article/3"})
    with open(f"{folder}/c.json", "w") as f:
        f.write('{"response": ')
    landing_stream.start_folder_ingest(spark, folder, "archives", out, ckpt)
    loaded = sorted(r.article_id for r in landing_stream.read_output(spark, out, "archive")
                    .collect())
    assert loaded == ["news://article/1", "news://article/2", "news://article/3"]
    codes = sorted((r.file_name, r.code) for r in landing_stream.read_output(spark, out, "audit")
                   .collect())
    assert codes == [("archives/a.json", 0), ("archives/b.json", 0), ("archives/c.json", 100)]


def test_reads_start_from_the_compacted_batches(spark, sf001, scratch_dir):
    files = read_table(spark, sf001, "landing_files")
    chunks = write_chunks(files, "arrived_at", 4, f"{scratch_dir}/chunks")
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    publish(chunks[:3], source, 0)
    landing_stream.start_landing_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    before = spark_rows(landing_stream.read_output(spark, out, "archive"))
    compact(spark, f"{out}/archive", ("pub_year",))
    assert_same_rows(spark_rows(landing_stream.read_output(spark, out, "archive")), before, "compacted archive")
    publish(chunks[3:], source, 3)
    landing_stream.start_landing_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    want = ingest.load_archive_files(spark, sf001, f"{scratch_dir}/batch")
    after = landing_stream.read_output(spark, out, "archive")
    assert_same_rows(spark_rows(after.select(*want.columns)), spark_rows(want), "archive")
    assert not [f for f in after.inputFiles() if re.search(r"/archive/batch_id=[012]/", f)]


def test_price_history_restart(spark, sf001, scratch_dir):
    quotes, prices = (read_table(spark, sf001, name) for name in ("price_quotes", "prices"))
    chunks = write_chunks(quotes, "received_at", 3, f"{scratch_dir}/chunks")
    source, winners, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/winners", f"{scratch_dir}/ckpt"
    publish(chunks[:2], source, 0)
    price_history.start_price_history(spark, source, winners, ckpt, quotes.schema, max_files_per_trigger=1)
    price_history.compact_history(spark, winners)
    forget_last_commit(ckpt)
    publish(chunks[2:] + chunks[:1], source, 2)   # the first chunk is delivered again
    price_history.start_price_history(spark, source, winners, ckpt, quotes.schema, max_files_per_trigger=1)
    _, want = duckdb_rows(plain_sql("price_snapshot_history"), sf001)
    assert_same_rows(spark_rows(price_history.current_history(spark, winners, prices)), want, "history")
