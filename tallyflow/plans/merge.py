"""Incremental maintenance of the loaded history and of the enriched table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import series
from tallyflow.sources.parquet_sink import layout_for_write, publish_partitioned

KEY = ("state_code", "date")
COUNT_COLUMNS = ("state_code", "date", "state", "cured", "death", "positive")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the path now
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


@dataclass
class InsertResult:
    table: DataFrame
    skipped: DataFrame


def insert_new_keys(spark: SparkSession, target_path: str, batch: DataFrame,
                    schema: T.StructType = schemas.REGION_COUNTS, key=KEY,
                    skipped_path: str | None = None) -> InsertResult:
    """Insert the batch rows whose key is not in the target; keep the rest as is.

    Like a primary-key insert: an existing key keeps the target's values and
    the batch row is reported as skipped, in ``skipped_path`` if given.  New rows are appended to the target
    folder, so existing files are never rewritten and applying the same batch
    twice appends nothing the second time.

    Only the target's key columns are read, and matched with the batch's keys.
    """
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    target = _read_or_empty(spark, target_path, schema)
    batch_keys = batch.select(*key).distinct()
    existing = target.select(*key).join(batch_keys, on=list(key), how="left_semi")
    existing = _session.stored(existing, "existing-keys")
    new_rows = batch.join(existing, on=list(key), how="left_anti")
    skipped = batch.join(existing, on=list(key), how="left_semi")
    if skipped_path is not None:
        skipped.write.mode("overwrite").parquet(skipped_path)
        skipped = spark.read.schema(schema).parquet(skipped_path)
    new_rows.write.mode("append").parquet(target_path)
    return InsertResult(table=spark.read.schema(schema).parquet(target_path), skipped=skipped)


#: Most (year, month) partitions one merge may name in a literal filter.
MAX_MONTHS = 10_000


def month_filter(months: DataFrame) -> F.Column:
    """A literal filter on the (year, month) partition columns.

    The list of months is bounded by the calendar (checked against
    :data:`MAX_MONTHS`), so it is collected and written into the plan, where
    Spark prunes every other partition folder at planning time.
    """
    rows = months.limit(MAX_MONTHS + 1).collect()
    if len(rows) > MAX_MONTHS:
        raise ValueError(f"more than {MAX_MONTHS} month partitions to rewrite")
    cond = F.lit(False)
    for r in rows:
        cond = cond | ((F.col("year") == F.lit(r["year"])) & (F.col("month") == F.lit(r["month"])))
    return cond


@dataclass
class LateMergeResult:
    """``affected_months`` are those whose totals the late rows can change.  They follow
    from the late rows and the table alone, so they are the same when a merge is repeated;
    ``rewritten_months`` are the ones among them that were not up to date yet."""

    table: DataFrame
    rewritten_months: DataFrame
    affected_months: DataFrame


def merge_late_rows(spark: SparkSession, location: str, late: DataFrame) -> LateMergeResult:
    """Bring a published enriched table up to date with late or corrected rows.

    A late row replaces any row with its key.  Of several late rows with one key the
    one with the largest ``(positive, cured, death, state)`` counts, nulls smallest.  Only regions with late rows are
    recomputed: their published rows (found by a semi-join on the region
    codes) and the late rows go through the same delta window as a full
    rebuild.  Recomputed rows that differ from what is published determine the
    affected months - a late row changes its own delta and that of its region's
    next date, which may lie in another month.  Those month partitions are
    rewritten whole (dynamic partition overwrite) and only they are read, through
    a literal partition filter; no other file is touched.
    The late and the recomputed rows are stored once for all that reads them, and so are
    the other regions' rows of those months, so the write never reads the files it replaces.
    """
    late = late.select(*[F.col(c) for c in COUNT_COLUMNS]).withColumn(
        "state_code", F.col("state_code").cast("long"))
    late = late.groupBy(*KEY).agg(F.max(F.struct("positive", "cured", "death", "state")).alias("r")).select(
        *KEY, "r.state", "r.cured", "r.death", "r.positive")
    late = _session.stored(late, "late-rows")
    published = _read_or_empty(spark, location, schemas.ENRICHED)
    codes = late.select("state_code").distinct()
    old = published.join(codes, on="state_code", how="left_semi")
    kept_old = old.select(*COUNT_COLUMNS).join(late.select(*KEY), on=list(KEY), how="left_anti")
    # A late row sets its own change and that of its region's next row.
    both = kept_old.withColumn("_late", F.lit(False)).unionByName(late.withColumn("_late", F.lit(True)))
    touched = F.col("_late") | F.lag("_late", 1, False).over(series.by_region())
    deltas = series.cumulative_to_delta(both.withColumn("_touched", touched))
    cols = list(series.ENRICHED_COLUMNS)
    recomputed = _session.stored(series.with_calendar(deltas).select(*cols, "_touched"), "recomputed-rows")

    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    compared = recomputed.alias("n").join(old.alias("o"), on=list(KEY), how="left")
    _session.checkpoint_dir(spark)
    months = compared.groupBy(F.col("n.year").alias("year"), F.col("n.month").alias("month")).agg(
        F.max(~same).alias("changed"), F.max("_touched").alias("touched")).checkpoint(eager=True)
    changed_months = months.where("changed").select("year", "month")
    affected = months.where("touched").select("year", "month")
    in_months = month_filter(changed_months)

    untouched = published.where(in_months).join(codes, on="state_code", how="left_anti")
    untouched = _session.stored(untouched.select(*cols), "untouched-rows")
    content = untouched.unionByName(recomputed.drop("_touched").where(in_months)).select(*cols)
    if not content.isEmpty():
        (layout_for_write(content)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(location))
    return LateMergeResult(table=spark.read.schema(schemas.ENRICHED).parquet(location),
                           rewritten_months=changed_months, affected_months=affected)


def publish_initial(spark: SparkSession, counts: DataFrame, location: str) -> None:
    """First load of an enriched table that later receives late rows."""
    publish_partitioned(series.enrich(counts), location)
