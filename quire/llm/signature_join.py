"""N-gram Jaccard join: groups of texts whose word shingles overlap enough.

Equal shingle sets are joined first, so a text copied a million times costs
one comparison.  The distinct sets then get min-hash band keys: at a similarity
of 0.75 or more, two sets fail to share one of the 56 keys of four min-hashes
with a probability below one in a billion.  Signature trees find the pairs that
really reach the similarity, in two steps:

1. every text meets the least text with which it shares a key, and the others that
   do so.  This joins most copies, however large their group is;
2. texts that still share keys with other groups are compared by their shingles.
   Only shingles found in several groups can link them, so a text needs enough of
   these, and it must share one of its rarest with a text of fitting length.  What
   is left are few texts, all close to the similarity, and these are compared in full.

Texts that only look alike, as pages made from one template do, drop out of the
second step without being compared.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from quire.llm.components import connected_components
from quire.llm.joins import counted
from quire.llm.signature_tree import overlap_groups
from quire.llm.words import mix, powers, shingle_set

BAND_ROWS = 4
BANDS = 56
PAGE = 256
DELEGATES = 8
#: The most ids that are sent to every task to pick their texts.
PICKED = 2_000_000
_LINKS = "label long, found long"


def _band_keys():
    """A function from a shingle set to its band keys."""
    random = np.random.default_rng(75)
    count = BAND_ROWS * BANDS
    salt = random.integers(0, 2**32, (count, 1), dtype=np.uint32)
    factor = random.integers(0, 2**32, (count, 1), dtype=np.uint32) | np.uint32(1)
    place = np.arange(BANDS, dtype=np.uint64) * powers(2)[1]

    def keys(shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(count, 2**32 - 1, dtype=np.uint32)
        for k in range(0, values.size, 4096):
            np.minimum(least, ((values[k:k + 4096] ^ salt) * factor).min(axis=1), out=least)
        bands = least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * powers(BAND_ROWS)
        return mix(bands.sum(axis=1) + place).view(np.int64)

    return keys


def _features(width: int):
    def run(frames):
        keys = _band_keys()
        for frame in frames:
            sets = [shingle_set(text, width) for text in frame["text"]]
            yield pd.DataFrame({
                "id": frame["id"], "n_shingles": [s.size for s in sets],
                "set_key": [blake2b(s.tobytes(), digest_size=16).digest() if s.size else None for s in sets],
                "bands": [keys(s) if s.size else None for s in sets]})
    return run


def _link_page(width: int, percent: int):
    """Links between the labels of one page; only texts of one pool and part are compared."""
    def run(page: pd.DataFrame) -> pd.DataFrame:
        labels = page["label"].to_numpy()
        found = labels.copy()
        for places in page.groupby(["pool", "part"]).indices.values():
            names = np.unique(labels[places])
            if names.size > 1:
                sets = [shingle_set(text, width) for text in page["text"].iloc[places]]
                found[places] = names[overlap_groups(sets, labels[places], percent)]
        return pd.DataFrame({"label": labels, "found": found})[found < labels].drop_duplicates()
    return run


def _links(dealt: DataFrame, pages: int, width: int, percent: int) -> DataFrame:
    """``(label, found)`` for labels to be merged; ``dealt`` has the columns pool, part, label and text."""
    page = F.pmod(F.xxhash64("pool", "part"), F.lit(pages))
    return dealt.groupBy(page.alias("page")).applyInPandas(_link_page(width, percent), _LINKS).checkpoint()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 75) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Two texts are linked when their sets of distinct ``width``-word shingles
    have a Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is
    the least id reachable over links.  ASCII case is ignored, a text with
    fewer words is one shingle, and a null text or one without words has no
    shingles and no links.  Rows with one id count as one document.  A row with
    a null id finds the component of equal texts, else null.  Other columns are
    ignored.  The id is a long.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = rows.mapInPandas(
        _features(width), "id long, n_shingles long, set_key binary, bands array<long>").checkpoint()
    classes = (features.where("n_shingles > 0 and id is not null")
               .groupBy("set_key").agg(F.min("id").alias("rep")))

    keys = (features.where("n_shingles > 0").join(classes, "set_key").where("id = rep")
            .select("id", F.explode("bands").alias("key")))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    keys = keys.join(shared.select("key", "low"), "key").checkpoint()
    stars = counted(keys.groupBy("id").agg(F.min("low").alias("pool")), PICKED)
    texts = (rows.join(stars.select("id"), "id").dropDuplicates(["id", "text"]).where("text rlike '[^ \\\\t-\\\\r]'")
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    links = _links(texts.join(_star_places(stars), "id"), texts.count() // PAGE + 1, width, percent)
    labels = connected_components(links)
    places = _close_texts(texts, keys, labels, width, percent)
    if not places.isEmpty():
        links = links.union(_pool_links(texts, places, width, percent))
        labels = connected_components(links)

    named = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return features.join(named, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _star_places(stars: DataFrame) -> DataFrame:
    """Where each id meets others: with its pool's least text, and with its own pool if it is the least of one.

    Pools of more than a page are dealt into parts.  The least text and about ``DELEGATES``
    others go to all parts, which joins them.
    """
    places = stars.select("id", "pool").union(stars.select("pool", "pool")).distinct()
    large = counted(places.groupBy("pool").agg(F.count("*").alias("size")).where(F.col("size") > PAGE))
    parts = F.ceil(F.col("size") / PAGE)
    everywhere = (F.col("id") == F.col("pool")) | (F.pmod(F.xxhash64("id", F.lit(1)), "size") < DELEGATES)
    zero = F.lit(0).cast("long")
    part = (F.when(F.col("size").isNull(), F.array(zero)).when(everywhere, F.sequence(zero, parts - 1))
            .otherwise(F.array(F.pmod(F.xxhash64("id"), parts))))
    return counted(places.join(large, "pool", "left").select(
        "id", F.col("id").alias("label"), "pool", F.explode(part).alias("part")))


def _shingle_rows(width: int):
    def run(frames):
        for frame in frames:
            sets = [shingle_set(text, width) for text in frame["text"]]
            yield pd.DataFrame({"row": frame["row"], "label": frame["label"], "size": [s.size for s in sets],
                                "shingles": [s.view(np.int64) for s in sets]})
    return run


def _close_texts(texts: DataFrame, keys: DataFrame, labels: DataFrame, width: int, percent: int) -> DataFrame:
    """``(row, label, pool)`` of the texts that may have links to other labels; such links lie within a pool.

    Shingles that only one label has can't be part of such a link.  The others are ordered by
    the number of texts that have them.  If the first one that two texts share has ``rest``
    shingles of a text from its place on, the texts share ``rest`` at most.  With the wanted
    similarity this limits the size of the other text.
    """
    keys = keys.join(counted(labels), F.col("id") == F.col("node"), "left").select(
        "id", "key", F.coalesce("component", "id").alias("label"))
    mixed = keys.groupBy("key").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    unsettled = counted(keys.join(mixed.select("key"), "key").select("id", "label").distinct())

    one = Window.partitionBy("shingle")
    common = (texts.join(unsettled, "id").select("row", "label", "text")
              .mapInPandas(_shingle_rows(width), "row long, label long, size long, shingles array<long>")
              .select("row", "label", "size", F.explode("shingles").alias("shingle"))
              .select("*", F.count("*").over(one).alias("texts"), F.min("label").over(one).alias("first"),
                      F.max("label").over(one).alias("last")).where("first < last"))
    ordered = (common.groupBy("row", "label", "size")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shingles"))
               .where(F.size("shingles") * 100 >= F.col("size") * percent))
    rest = F.size("shingles") - F.col("place")
    rare = (ordered.select("*", F.posexplode("shingles").alias("place", "at"))
            .select("row", "label", "size", F.col("at.shingle").alias("shingle"),
                    F.floor((rest * (100 + percent) - F.col("size") * percent) / percent).alias("most"))
            .where(F.col("most") * 100 >= F.col("size") * percent).checkpoint())
    a, b = rare.alias("a"), rare.alias("b")
    close = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                   & (F.col("a.size") <= F.col("b.most")) & (F.col("b.size") <= F.col("a.most")), "left_semi")
    pools = close.select("row", "label", F.min("row").over(one).alias("low")).distinct().checkpoint()
    named = connected_components(pools.select("row", "low"))
    return (pools.select("row", "label").distinct().join(named, F.col("row") == F.col("node"))
            .select("row", "label", F.col("component").alias("pool")).checkpoint())


def _pool_links(texts: DataFrame, places: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between what is outside a pool's largest label and every page of the pool."""
    pools = (places.groupBy("pool", "label").count().groupBy("pool")
             .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.ceil(F.sum("count") / PAGE).alias("pages"),
                  F.ceil((F.sum("count") - F.max("count")) / PAGE).alias("chunks")).where("chunks > 0"))
    page, chunk = F.pmod(F.xxhash64("row"), "pages"), F.pmod(F.xxhash64("row", F.lit(1)), "chunks")
    zero = F.lit(0).cast("long")
    everyone = F.transform(F.sequence(zero, F.col("chunks") - 1), lambda k: page * F.col("chunks") + k)
    strays = F.transform(F.sequence(zero, F.col("pages") - 1), lambda k: k * F.col("chunks") + chunk)
    parts = F.when(F.col("label") == F.col("main"), everyone).otherwise(F.array_union(everyone, strays))
    dealt = counted(places.join(counted(pools), "pool").select("row", "label", "pool", F.explode(parts).alias("part")))
    return _links(texts.join(dealt, "row"), dealt.count() // PAGE + 1, width, percent)
