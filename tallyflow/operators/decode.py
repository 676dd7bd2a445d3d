"""Fetched snapshot documents to raw records.

For every manifest file the document is the latest successful fetch of its path.
The choice is an aggregate over the envelopes' small columns (partial, so a
path fetched very often never gathers in one task); the document text joins in
afterwards by fetch id, a unique key, so each payload is shuffled at most once.

A document is routed on its first non-blank character:

* ``[`` - current format: a JSON array of objects followed only by white space;
* ``{`` - legacy format: ``{"value": {...}},`` lines; one trailing comma is
  dropped and the text is wrapped in brackets, then decoded the same way;
* anything else, or text that fails to decode - malformed.

Spark's ``from_json`` tolerates text after an array (it returns the array), so
validity is checked separately: ``[`` + text + ``,0]`` must be a JSON array of
exactly two elements, which fails for truncated text, trailing text and
back-to-back arrays.  Record fields are read as text: a string's content, a
number's literal, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.partitioning import spread_thin_input

_S = T.StringType()
CURRENT_RECORD = T.StructType([T.StructField(c, _S) for c in
                               ("state_code", "state_name", "cured", "death", "positive")])
LEGACY_RECORD = T.StructType([T.StructField("value", T.StructType(
    [T.StructField(c, _S) for c in ("state", "cured", "death", "confirmed")]))])

# A number outside strings, after everything before it that is none.
_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''

FORMATS = ("current", "legacy", "empty", "malformed", "not_fetched")


def usable(envelopes: DataFrame) -> DataFrame:
    """Envelopes of successful fetches that carry a payload."""
    return envelopes.where((F.col("http_status") == 200) & F.col("payload").isNotNull())


def latest_fetch_per_path(envelopes: DataFrame) -> DataFrame:
    """``(listing_id, path) -> fetch_id`` of the latest usable fetch."""
    good = usable(envelopes).select("listing_id", "path", "fetched_at", "fetch_id")
    return good.groupBy("listing_id", "path").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def manifest_documents(manifest: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Manifest rows that have a usable fetch, with that fetch's document text.

    Adds ``fetch_id`` and ``text`` (the document's lines joined with no
    separator).  Adaptive execution broadcasts the manifest-to-fetch map where it
    turns out small, so payloads are then not shuffled.
    """
    chosen = manifest.join(latest_fetch_per_path(envelopes), on=["listing_id", "path"])
    texts = spread_thin_input(usable(envelopes), "fetch_id").select(
        "fetch_id", F.array_join("payload.blob.rawLines", "").alias("text"))
    return texts.join(chosen, on="fetch_id")


def _first_char(text: Column) -> Column:
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def _is_single_array(body: Column) -> Column:
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2,
                      F.lit(False))


def _objects(records: Column) -> Column:
    """The array, or null if an element is no object."""
    return F.when(~F.exists(records, lambda r: r.isNull()), records)


def _numbers_as_text(body: Column) -> Column:
    """JSON with its numbers put in quotes, since a parser would rewrite ``1.50`` and ``1e3``."""
    return F.regexp_replace(body, F.lit(_NUMBER), F.lit('$1"$2"'))


def with_format(docs: DataFrame) -> DataFrame:
    """Add ``format`` and the decoded record array (``current`` or ``legacy``).

    ``format`` is ``current``, ``empty``, ``legacy`` or ``malformed``.
    """
    text, strict = F.col("text"), {"allowSingleQuotes": "false"}
    first = _first_char(text)
    legacy_body = F.concat(F.lit("["), F.regexp_replace(text, r",\s*$", ""), F.lit("]"))
    current = F.when((first == "[") & _is_single_array(text),
                     _objects(F.from_json(_numbers_as_text(text), T.ArrayType(CURRENT_RECORD), strict)))
    legacy = F.when((first == "{") & _is_single_array(legacy_body),
                    _objects(F.from_json(_numbers_as_text(legacy_body), T.ArrayType(LEGACY_RECORD), strict)))
    decoded = docs.withColumn("current", current).withColumn("legacy", legacy)
    fmt = (F.when(F.col("current").isNotNull() & (F.size("current") == 0), F.lit("empty"))
           .when(F.col("current").isNotNull(), F.lit("current"))
           .when(F.col("legacy").isNotNull(), F.lit("legacy"))
           .otherwise(F.lit("malformed")))
    return decoded.withColumn("format", fmt)


def current_records(formatted: DataFrame, keep=("listing_id", "date_key", "source",
                                                "manifest_pos")) -> DataFrame:
    """Records of current-format documents, in document order."""
    rows = formatted.where(F.col("format") == "current").select(
        *keep, F.posexplode("current").alias("record_pos", "r"))
    return rows.select(*keep, F.col("record_pos").cast("int").alias("record_pos"),
                       "r.state_code", "r.state_name", "r.cured", "r.death", "r.positive")


def legacy_records(formatted: DataFrame, abbrevs: DataFrame,
                   keep=("listing_id", "date_key", "source", "manifest_pos")) -> DataFrame:
    """Records of legacy documents with their abbreviation looked up.

    ``record_pos`` counts every record of the document, found or not.  Unknown
    abbreviations keep null code and name and get ``unknown_abbreviation``.
    """
    rows = formatted.where(F.col("format") == "legacy").select(
        *keep, F.posexplode("legacy").alias("record_pos", "r"))
    flat = rows.select(*keep, F.col("record_pos").cast("int").alias("record_pos"),
                       F.col("r.value.state").alias("abbr"),
                       F.col("r.value.cured").alias("cured"),
                       F.col("r.value.death").alias("death"),
                       F.col("r.value.confirmed").alias("positive"))
    lookup = abbrevs.select("abbr", F.col("region_code").alias("state_code"),
                            F.col("region_name").alias("state_name"))
    joined = flat.join(lookup, on="abbr", how="left")
    return joined.withColumn(
        "reason", F.when(F.col("state_code").isNull(), F.lit("unknown_abbreviation")))


RAW_RECORD_COLUMNS = ("listing_id", "date_key", "source", "manifest_pos", "record_pos",
                      "state_code", "state_name", "cured", "death", "positive")


def decoded_records(formatted: DataFrame, abbrevs: DataFrame) -> DataFrame:
    """All raw records of both formats; unknown legacy abbreviations give no row."""
    legacy = legacy_records(formatted, abbrevs).where(F.col("reason").isNull())
    return (current_records(formatted).select(*RAW_RECORD_COLUMNS)
            .unionByName(legacy.select(*RAW_RECORD_COLUMNS)))


def census(manifest: DataFrame, formatted: DataFrame) -> DataFrame:
    """Manifest files per listing by document format (``not_fetched`` included)."""
    fmt = formatted.select("listing_id", "date_key", "format")
    joined = manifest.select("listing_id", "date_key").join(
        fmt, on=["listing_id", "date_key"], how="left")
    keyed = joined.select("listing_id", F.coalesce("format", F.lit("not_fetched")).alias("format"))
    return keyed.groupBy("listing_id", "format").agg(F.count(F.lit(1)).alias("files"))


def malformed(formatted: DataFrame) -> DataFrame:
    """Manifest files whose chosen document cannot be decoded."""
    return formatted.where(F.col("format") == "malformed").select(
        "listing_id", "date_key", "source", "fetch_id", F.lit("malformed_document").alias("reason"))


def missing_files(manifest: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Manifest files without a usable fetch, with their fetch attempts so far."""
    attempts = envelopes.groupBy("listing_id", "path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max(F.when((F.col("http_status") == 200) & F.col("payload").isNotNull(), 1))
        .alias("_usable"))
    joined = manifest.select("listing_id", "date_key", "path").join(
        attempts, on=["listing_id", "path"], how="left")
    return joined.where(F.col("_usable").isNull()).select(
        "listing_id", "date_key", "path", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_status")


def refetch_changes(envelopes: DataFrame) -> DataFrame:
    """Region records that changed between the first and latest usable fetch of a file.

    Only files fetched successfully at least twice whose first and latest
    documents are both valid current-format arrays are compared.  Records are
    matched by code text, the first record of a code in a document standing for
    it.  Rows are codes whose three counter texts differ (null-safe) or that
    appear in only one of the two documents.
    """
    good = usable(envelopes)
    order = F.struct("fetched_at", "fetch_id")
    pairs = good.select("listing_id", "path", "fetched_at", "fetch_id").groupBy(
        "listing_id", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("fetch_id", order).alias("first_id"),
        F.max_by("fetch_id", order).alias("latest_id")).where(F.col("n") >= 2)
    sides = pairs.select("listing_id", "path", F.col("first_id").alias("fetch_id"),
                         F.lit("first").alias("side")).unionByName(
        pairs.select("listing_id", "path", F.col("latest_id").alias("fetch_id"),
                     F.lit("latest").alias("side")))
    texts = good.select("fetch_id", F.array_join("payload.blob.rawLines", "").alias("text"))
    docs = with_format(texts.join(sides, on="fetch_id"))
    valid = docs.where(F.col("format").isin("current", "empty"))
    both = valid.groupBy("listing_id", "path").agg(F.count(F.lit(1)).alias("_sides")).where(
        F.col("_sides") == 2).select("listing_id", "path")
    recs = valid.join(both, on=["listing_id", "path"], how="left_semi").select(
        "listing_id", "path", "side", F.posexplode("current").alias("pos", "r"))
    firsts = recs.where(F.col("r.state_code").isNotNull()).groupBy(
        "listing_id", "path", "side", F.col("r.state_code").alias("state_code")).agg(
        F.min_by(F.struct(F.col("r.positive").alias("positive"), F.col("r.cured").alias("cured"),
                          F.col("r.death").alias("death")), "pos").alias("v"))
    first = firsts.where(F.col("side") == "first").select(
        "listing_id", "path", "state_code", F.col("v").alias("a"))
    latest = firsts.where(F.col("side") == "latest").select(
        "listing_id", "path", "state_code", F.col("v").alias("b"))
    joined = first.join(latest, on=["listing_id", "path", "state_code"], how="full")
    same = (F.col("a").isNotNull() & F.col("b").isNotNull()
            & F.col("a.positive").eqNullSafe(F.col("b.positive"))
            & F.col("a.cured").eqNullSafe(F.col("b.cured"))
            & F.col("a.death").eqNullSafe(F.col("b.death")))
    return joined.where(~same).select(
        "listing_id", "path", "state_code",
        F.col("a.positive").alias("first_positive"), F.col("b.positive").alias("latest_positive"),
        F.col("a.cured").alias("first_cured"), F.col("b.cured").alias("latest_cured"),
        F.col("a.death").alias("first_death"), F.col("b.death").alias("latest_death"))


def coverage_by_month(listings: DataFrame, manifest: DataFrame, formatted: DataFrame) -> DataFrame:
    """Per feed and month: days with a usable snapshot file, and how many of
    those days' documents are malformed."""
    from tallyflow.functions.parsing import parse_date_key

    feeds = listings.select("listing_id", "feed_id").dropDuplicates(["listing_id"])
    days = (formatted.where(parse_date_key(F.col("date_key")).isNotNull())
            .select("listing_id", "date_key", "format")
            .join(feeds, on="listing_id"))
    return days.groupBy("feed_id", F.substring("date_key", 1, 7).alias("month")).agg(
        F.countDistinct("date_key").alias("days"),
        F.countDistinct(F.when(F.col("format") == "malformed", F.col("date_key"))).alias("malformed"))
