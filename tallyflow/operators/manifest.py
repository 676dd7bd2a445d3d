"""Directory listings to the manifest of snapshot files to load.

A listing is one row holding its items in listing order.  Items are exploded
with their position; one aggregate per ``(listing, date key)`` keeps the last
listed item and the first position of the key, and a window per listing turns
first positions into the key's rank.  A listing holds at most a few files per
calendar day, so that window is bounded by the calendar, whatever the number of
listings.  Repeated copies of a listing collapse in the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.presets import NATIONAL, Rules

MANIFEST_COLUMNS = ("listing_id", "date_key", "name", "path", "source", "manifest_pos")


def listing_items(listings: DataFrame) -> DataFrame:
    """One row per listed item: listing, position, name, path and date key."""
    exploded = listings.select(
        "listing_id", "base_url", F.posexplode("payload.tree.items").alias("pos", "item"))
    return exploded.select(
        "listing_id", "base_url", "pos", F.col("item.name").alias("name"),
        F.col("item.path").alias("path"),
        F.substring(F.col("item.name"), 1, 10).alias("date_key")).where(F.col("name").isNotNull())


def resolve(listings: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """The manifest: one file per listing and date key, the last listed winning.

    ``manifest_pos`` is the rank of the key among the listing's distinct keys in
    order of first appearance.  Each alias (a day-first key whose file also
    serves an ISO key) then points the ISO key at the day-first key's file,
    replacing its file if present (keeping its rank) or adding it after all
    other keys.  The day-first entry stays.  ``source`` is the listing's base
    URL followed by the item path.
    """
    items = listing_items(listings)
    per_key = items.groupBy("listing_id", "date_key").agg(
        F.min("pos").alias("first_pos"),
        F.max_by(F.struct("name", "path", "base_url"), "pos").alias("last"))
    w = Window.partitionBy("listing_id").orderBy("first_pos")
    ranked = per_key.select(
        "listing_id", "date_key", F.col("last.name").alias("name"),
        F.col("last.path").alias("path"),
        F.concat(F.col("last.base_url"), F.col("last.path")).alias("source"),
        (F.row_number().over(w) - 1).cast("int").alias("manifest_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("listing_id")).alias("_keys"))
    if not rules.manifest_aliases:
        return ranked.select(*MANIFEST_COLUMNS)

    # Alias entries carry priority 1 so they win the name and path of their key;
    # an alias key that was not listed takes the next free rank.
    entries = ranked.select(*MANIFEST_COLUMNS, F.lit(0).alias("_prio"))
    for i, (src, dst) in enumerate(rules.manifest_aliases.items()):
        alias = ranked.where(F.col("date_key") == F.lit(src)).select(
            "listing_id", F.lit(dst).alias("date_key"), "name", "path", "source",
            (F.col("_keys") + i).cast("int").alias("manifest_pos"), F.lit(1).alias("_prio"))
        entries = entries.unionByName(alias)
    merged = entries.groupBy("listing_id", "date_key").agg(
        F.max_by(F.struct("name", "path", "source"), "_prio").alias("f"),
        F.min_by("manifest_pos", "_prio").alias("manifest_pos"))
    return merged.select("listing_id", "date_key", "f.name", "f.path", "f.source", "manifest_pos")
