"""Explicit schemas of the input tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()

LISTING_ITEM = T.StructType([T.StructField("name", _S), T.StructField("path", _S)])

FEED_LISTINGS = T.StructType([
    T.StructField("listing_id", _L),
    T.StructField("feed_id", _L),
    T.StructField("base_url", _S),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("payload", T.StructType([
        T.StructField("tree", T.StructType([
            T.StructField("items", T.ArrayType(LISTING_ITEM))]))])),
])

SNAPSHOT_ENVELOPES = T.StructType([
    T.StructField("fetch_id", _L),
    T.StructField("listing_id", _L),
    T.StructField("path", _S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", _I),
    T.StructField("payload", T.StructType([
        T.StructField("blob", T.StructType([
            T.StructField("rawLines", T.ArrayType(_S))]))])),
])

SNAPSHOT_RECORDS = T.StructType([
    T.StructField("record_id", _L),
    T.StructField("state_code", _S),
    T.StructField("state_name", _S),
    T.StructField("cured", _S),
    T.StructField("death", _S),
    T.StructField("positive", _S),
    T.StructField("date_key", _S),
    T.StructField("source", _S),
    T.StructField("source_seq", _L),
    T.StructField("record_pos", _I),
    T.StructField("landed_at", T.TimestampType()),
])

REGION_ABBREVS = T.StructType([
    T.StructField("abbr", _S),
    T.StructField("region_name", _S),
    T.StructField("region_code", _S),
])

REGION_COUNTS = T.StructType([
    T.StructField("state_code", _L),
    T.StructField("date", T.DateType()),
    T.StructField("state", _S),
    T.StructField("cured", _I),
    T.StructField("death", _I),
    T.StructField("positive", _I),
])

CLEAN = T.StructType([
    T.StructField("state_code", _I),
    T.StructField("date", T.DateType()),
    T.StructField("state", _S),
    T.StructField("cured", _I),
    T.StructField("death", _I),
    T.StructField("positive", _I),
])

ENRICHED = T.StructType(list(REGION_COUNTS.fields) + [
    T.StructField("newly_active", _I),
    T.StructField("newly_cured", _I),
    T.StructField("newly_death", _I),
    T.StructField("year", _S),
    T.StructField("month", _S),
])

ENRICHED_DDL = (
    "state_code BIGINT, date DATE, state STRING, cured INT, death INT, positive INT, "
    "newly_active INT, newly_cured INT, newly_death INT, year STRING, month STRING")

MONTHLY = T.StructType([
    T.StructField("year", _S), T.StructField("month", _S),
    T.StructField("monthly_active", _L), T.StructField("monthly_death", _L),
    T.StructField("monthly_cured", _L),
])

#: The raw text fields of a record, in the order they are validated.
RAW_FIELDS = ("state_code", "state_name", "cured", "death", "positive")

QUARANTINE = T.StructType([
    T.StructField("record_id", _L),
    T.StructField("state_code", _S),
    T.StructField("state_name", _S),
    T.StructField("cured", _S),
    T.StructField("death", _S),
    T.StructField("positive", _S),
    T.StructField("date_key", _S),
    T.StructField("source", _S),
    T.StructField("record_pos", _I),
    T.StructField("reason", _S),
])

TABLES = {
    "feed_listings": FEED_LISTINGS,
    "snapshot_envelopes": SNAPSHOT_ENVELOPES,
    "snapshot_records": SNAPSHOT_RECORDS,
    "region_abbrevs": REGION_ABBREVS,
    "region_counts": REGION_COUNTS,
}
