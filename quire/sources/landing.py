"""Landing files: raw JSON envelopes waiting to be loaded.

Each landing row holds one whole file (``file_name``, ``collection``,
``arrived_at``, ``body``).  Loading follows the envelope of its collection:

* ``archives`` and ``articles`` files hold ``{"response": {"docs": [...]}}``;
  ``docs`` may also be a single object (one row).  Each doc keeps a fixed
  list of fields, ``_id`` renamed to ``article_id``.
* ``books`` files hold ``{"results": {<dates>, "lists": [...]}}``; each list
  becomes one row carrying the results' date fields, unless it has its own.

Every file gets a result code: 100 for a body that is not valid JSON, 200 when
the payload is missing, null or empty, 220 when a books payload has no
``lists`` key, 0 when loaded.  Parsing is ``from_json`` with explicit schemas,
run on the executors; a body is never inspected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)

from quire.functions.dates import parse_day, parse_pub_ts
from quire.functions.text import is_json

ARCHIVES, SEARCH, BOOKS = "archives", "articles", "books"

CODE_OK = 0
CODE_MALFORMED = 100
CODE_NO_PAYLOAD = 200
CODE_NO_UNWIND_KEY = 220

_S, _I = StringType(), IntegerType()

HEADLINE = StructType([StructField("main", _S), StructField("print_headline", _S)])
KEYWORD = StructType([StructField("name", _S), StructField("value", _S),
                      StructField("rank", _I), StructField("major", _S)])

# Fields kept from an article doc, in output order; ``_id`` becomes ``article_id``.
# ``multimedia`` and ``byline`` are read as strings, so their JSON value is kept as text.
DOC_SCHEMA = StructType([
    StructField("_id", _S), StructField("uri", _S), StructField("web_url", _S),
    StructField("abstract", _S), StructField("snippet", _S),
    StructField("lead_paragraph", _S), StructField("source", _S),
    StructField("pub_date", _S), StructField("document_type", _S),
    StructField("news_desk", _S), StructField("section_name", _S),
    StructField("type_of_material", _S), StructField("word_count", _I),
    StructField("headline", HEADLINE), StructField("keywords", ArrayType(KEYWORD)),
    StructField("multimedia", _S), StructField("byline", _S),
])
ARTICLE_COLUMNS = ["article_id"] + [f.name for f in DOC_SCHEMA.fields[1:]]

BOOK = StructType([StructField(n, _I if n in {"rank", "rank_last_week", "weeks_on_list",
                                              "book_image_width", "book_image_height"} else _S)
                   for n in ("title", "author", "publisher", "primary_isbn10",
                             "primary_isbn13", "amazon_product_url", "description", "rank",
                             "rank_last_week", "weeks_on_list", "book_image",
                             "book_image_width", "book_image_height")])
RESULT_FIELDS = ("bestsellers_date", "published_date", "published_date_description",
                 "previous_published_date", "next_published_date")
LIST_SCHEMA = StructType([
    StructField("list_id", _I), StructField("list_name", _S),
    StructField("list_name_encoded", _S), StructField("display_name", _S),
    StructField("updated", _S), StructField("list_image", _S),
    StructField("list_image_width", _I), StructField("list_image_height", _I),
    StructField("books", ArrayType(BOOK)),
])
BOOK_LIST_COLUMNS = list(RESULT_FIELDS) + [f.name for f in LIST_SCHEMA.fields]

# The envelope is parsed with the payload kept as JSON text, so its shape
# (array, object, missing) can be told apart before the typed parse.
_ENVELOPE = StructType([
    StructField("status", _S),
    StructField("response", StructType([StructField("docs", _S)])),
    StructField("results", _S),
])
_RESULTS = StructType([StructField(n, _S) for n in RESULT_FIELDS]
                      + [StructField("lists", ArrayType(StructType(
                          [StructField(n, _S) for n in RESULT_FIELDS] + LIST_SCHEMA.fields)))])

AUDIT_COLUMNS = ("file_name", "arrived_at", "collection", "status", "code", "rows_loaded")
AUDIT_SCHEMA = StructType([
    StructField("file_name", _S), StructField("arrived_at", TimestampType()),
    StructField("collection", _S), StructField("status", _S), StructField("code", _I),
    StructField("rows_loaded", LongType()),
])


def _with_doubles(kind: DataType) -> DataType:
    """``kind`` with its integers read as doubles, since JSON may write 5 as ``5.0``."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_doubles(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_with_doubles(kind.elementType))
    return DoubleType() if isinstance(kind, IntegerType) else kind


def _with_integers(value: Column, kind: DataType) -> Column:
    """``value``, read as ``_with_doubles(kind)``, as ``kind``; numbers that are no integers are null."""
    if isinstance(kind, StructType):
        fields = [_with_integers(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType) and _with_doubles(kind) != kind:
        return F.transform(value, lambda item: _with_integers(item, kind.elementType))
    return F.when(value == F.floor(value), value.try_cast("int")) if isinstance(kind, IntegerType) else value


def _read_json(text: Column, kind: DataType) -> Column:
    return _with_integers(F.from_json(text, _with_doubles(kind)), kind)


def _docs(text: Column) -> Column:
    """Doc array from the ``docs`` JSON text: an array, or one object as one row."""
    t = F.ltrim(text)
    docs = (F.when(t.startswith("["), text).when(t.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))))
    return _read_json(docs, ArrayType(DOC_SCHEMA))


def parse_landing(df: DataFrame) -> DataFrame:
    """Landing rows with their result code, status, row count and parsed payload.

    Adds ``code``, ``status``, ``rows_loaded``, ``docs`` (article collections)
    and ``results`` (books).  The body is parsed once per row.
    """
    env = F.from_json("body", _ENVELOPE)
    parsed = df.withColumn("_env", env)
    valid = is_json("body")
    is_books = F.col("collection") == BOOKS
    docs = F.when(~is_books, _docs(F.col("_env.response.docs")))
    results_text = F.when(is_books, F.col("_env.results"))
    results_keys = F.from_json(results_text, MapType(_S, _S))
    results = _read_json(results_text, _RESULTS)
    parsed = parsed.select("*", docs.alias("docs"), results.alias("results"),
                           results_keys.alias("_keys"), valid.alias("_valid"))
    no_payload = F.when(is_books, F.coalesce(F.size("_keys"), F.lit(0)) <= 0) \
                  .otherwise(F.coalesce(F.size("docs"), F.lit(0)) <= 0)
    no_lists = is_books & ~F.coalesce(F.map_contains_key("_keys", "lists"), F.lit(False))
    code = (F.when(~F.col("_valid"), F.lit(CODE_MALFORMED))
             .when(no_payload, F.lit(CODE_NO_PAYLOAD))
             .when(no_lists, F.lit(CODE_NO_UNWIND_KEY))
             .otherwise(F.lit(CODE_OK)))
    n_rows = F.when(is_books, F.coalesce(F.size("results.lists"), F.lit(0))) \
              .otherwise(F.coalesce(F.size("docs"), F.lit(0)))
    out = parsed.withColumn("code", code)
    return (out.withColumn("status", F.when(F.col("code") == CODE_OK, F.lit("processed"))
                                      .otherwise(F.lit("failed")))
               .withColumn("rows_loaded", F.when(F.col("code") == CODE_OK, n_rows)
                                           .otherwise(F.lit(0)).cast("bigint"))
               .drop("_env", "_keys", "_valid"))


def read_landing_dir(spark, folder: str, collection: str, ext: str = "json") -> DataFrame:
    """Landing rows from a folder of raw files, one row per file.

    Each file is read whole (``wholetext``) on the executors; ``file_name``
    is ``<collection>/<base name>`` and ``arrived_at`` the file's
    modification time.
    """
    files = (spark.read.option("pathGlobFilter", f"*.{ext}")
             .text(folder, wholetext=True))
    return as_landing_rows(files, collection)


def as_landing_rows(files: DataFrame, collection: str) -> DataFrame:
    """Landing rows from a whole-file text read (batch or stream) of one collection."""
    base = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return files.select(F.concat(F.lit(f"{collection}/"), base).alias("file_name"),
                        F.lit(collection).alias("collection"),
                        F.col("_metadata.file_modification_time").alias("arrived_at"),
                        F.col("value").alias("body"))


def audit_rows(parsed: DataFrame) -> DataFrame:
    """One audit row per landing row."""
    return parsed.select(*AUDIT_COLUMNS)


def audit_summary(audit: DataFrame) -> DataFrame:
    """The run's worst result code and its set of codes (one row)."""
    return audit.agg(F.max("code").alias("worst_code"),
                     F.array_sort(F.collect_set("code")).alias("codes"),
                     F.count(F.lit(1)).alias("files"),
                     F.count_if(F.col("code") != CODE_OK).alias("failed_files"))


def failed_files(parsed: DataFrame) -> DataFrame:
    """Failed landing rows with their body, for the quarantine folder."""
    return parsed.filter(F.col("code") != CODE_OK).select(
        "file_name", "collection", "arrived_at", "code", "body")


def article_rows(parsed: DataFrame) -> DataFrame:
    """Loaded article rows (one per doc) with ``file_name`` and the UTC year ``pub_year``."""
    docs = parsed.filter(F.col("code") == CODE_OK).select(
        "file_name", F.explode("docs").alias("d"))
    cols = [F.col("d._id").alias("article_id")] + [F.col(f"d.{c}").alias(c)
                                                   for c in ARTICLE_COLUMNS[1:]]
    rows = docs.select("file_name", *cols)
    return rows.withColumn("pub_year", F.year(parse_pub_ts("pub_date")))


def _deliveries(files: DataFrame) -> DataFrame:
    """Parsed landing rows that load, with what orders them: ``arrived_at``, ``file_name`` and ``body``.

    Bodies are compared only for files that share a name and a time, so others
    don't carry theirs along with each of their rows.
    """
    shared = (files.groupBy("arrived_at", "file_name").agg(F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("arrived_at", "file_name", F.lit(True).alias("shared")))
    parsed = parse_landing(files).filter(F.col("code") == CODE_OK).join(shared, ["arrived_at", "file_name"], "left")
    return parsed.withColumn("body", F.when(F.col("shared"), F.col("body")))


def newest_articles(files: DataFrame) -> DataFrame:
    """The newest delivery of each article in the archive and search files, whole.

    Newest is the latest ``arrived_at``, then the greater ``file_name``, the
    greater ``body`` and the later place in ``docs``.
    """
    docs = (_deliveries(files.filter(F.col("collection").isin(ARCHIVES, SEARCH)))
            .select("arrived_at", "file_name", "body", F.posexplode("docs").alias("place", "d"))
            .filter(F.col("d._id").isNotNull()))
    newest = docs.groupBy(F.col("d._id").alias("article_id")).agg(
        F.max(F.struct("arrived_at", "file_name", "body", "place", "d")).alias("n"))
    return newest.select("article_id", *[F.col(f"n.d.{c}").alias(c) for c in ARTICLE_COLUMNS[1:]],
                         "n.file_name", "n.arrived_at")


def newest_lists(files: DataFrame) -> DataFrame:
    """The newest delivery of each list and publication date in the bestseller files, whole.

    Newest means what it does in ``newest_articles``.  Lists without an id or a date are left out.
    """
    lists = (_deliveries(files.filter(F.col("collection") == BOOKS))
             .select("arrived_at", "file_name", "body", "results", F.posexplode("results.lists").alias("place", "l"))
             .select("arrived_at", "file_name", "body", "place", F.struct(*_list_columns()).alias("l"))
             .filter(F.col("l.list_id").isNotNull() & F.col("l.published_date").isNotNull()))
    newest = lists.groupBy("l.list_id", "l.published_date").agg(
        F.max(F.struct("arrived_at", "file_name", "body", "place", "l")).alias("n"))
    return newest.select("n.l.*", "n.file_name", "n.arrived_at")


def _list_columns() -> list[Column]:
    """The columns of a list ``l`` of ``results``; its own dates win over those of the results."""
    return ([F.coalesce(f"l.{c}", f"results.{c}").alias(c) for c in RESULT_FIELDS]
            + [F.col(f"l.{f.name}").alias(f.name) for f in LIST_SCHEMA.fields])


def book_list_rows(parsed: DataFrame) -> DataFrame:
    """Loaded list rows (one per list) with ``file_name`` and the year ``pub_year``."""
    lists = parsed.filter(F.col("code") == CODE_OK).select(
        "file_name", "results", F.explode("results.lists").alias("l"))
    rows = lists.select("file_name", *_list_columns())
    return rows.withColumn("pub_year", F.year(parse_day("published_date")))


def rows_for(parsed: DataFrame, collection: str) -> DataFrame:
    """Loaded rows of one collection."""
    subset = parsed.filter(F.col("collection") == collection)
    return book_list_rows(subset) if collection == BOOKS else article_rows(subset)
