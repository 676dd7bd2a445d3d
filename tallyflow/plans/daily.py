"""The daily job: a day's fetched documents brought into all tables and reports.

Every run starts from the tables that the run before left. It ingests the day's envelopes,
compares the touched months of the clean table with what they held, and passes only these
changes on: the daily changes are computed anew for the regions concerned, and of the enriched
table only the months are rewritten in which a row differs. Monthly totals are updated for the
same months and rankings for their years, from small totals per region and month.

All tables lie in one :class:`~tallyflow.streaming.state.BucketStore`. A run commits once,
after everything is written, together with its line in the log of runs: a run that stops part
way leaves the tables of the day before, and the next start does it again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import manifest, reports, series
from tallyflow.plans import incremental
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore, Entry

_L, _S = T.LongType(), T.StringType()
RUNS = T.StructType([T.StructField("run_date", T.DateType()), *[T.StructField(c, _L) for c in (
    "envelopes", "added", "changed", "removed", "months")]])
REGION_MONTHS = T.StructType([
    T.StructField("year", _S), T.StructField("month", _S), T.StructField("state", _S), T.StructField("state_code", _L),
    *[T.StructField(c, _L) for c in ("newly_active", "newly_cured", "newly_death")]])
RANKINGS = T.StructType([
    T.StructField("measure", _S), T.StructField("year", _S), T.StructField("state", _S),
    T.StructField("state_code", _L), T.StructField("total", _L), T.StructField("rank", T.IntegerType())])
TABLES = {**incremental.INGEST_TABLES, "enriched": schemas.ENRICHED, "region_months": REGION_MONTHS,
          "monthly": schemas.MONTHLY, "rankings": RANKINGS, "runs": RUNS}

KEY = ["state_code", "date"]


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(state_code, date, kind)`` of rows that were ``added``, ``changed`` or ``removed``."""
    values = [c for c in after.columns if c not in KEY]
    old = before.select(*KEY, F.struct(*values).alias("old"))
    new = after.select(*KEY, F.struct(*values).alias("new"))
    kind = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
            .when(F.col("old") != F.col("new"), F.lit("changed"))
            .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed")))
    return old.join(new, KEY, "full").select(*KEY, kind.alias("kind")).where("kind is not null")


def _month_bucket() -> F.Column:
    return F.date_format("date", "yyyy-MM")


def restated_months(store: BucketStore, changes: DataFrame, entries: list[Entry]) -> tuple[list[Entry], list[str]]:
    """Commit entries that bring the enriched table up to date with a changed clean table, and their months.

    ``changes`` holds the ``state_code`` of each changed row, ``entries`` the staged clean table.
    """
    # Stored, since three joins read them and their size tells Spark when to send them to all tasks.
    regions = _session.stored(changes.select(F.col("state_code").cast("long").alias("state_code")).distinct(), "changed-regions")
    counts = store.read("clean", staged=entries).select(*schemas.CLEAN.fieldNames()).withColumn(
        "state_code", F.col("state_code").cast("long"))
    fresh = _session.stored(series.enrich(counts.join(regions, "state_code", "left_semi")), "daily-changes")
    published = store.read("enriched").join(regions, "state_code", "left_semi")
    months = sorted(r[0] for r in row_changes(published, fresh).select(_month_bucket()).distinct().collect())
    if not months:
        return [], []
    others = store.read("enriched", months).join(regions, "state_code", "left_anti")
    content = others.unionByName(fresh.where(_month_bucket().isin(months)))
    return store.stage("enriched", content.withColumn("bucket", _month_bucket()), months), months


def run_day(spark: SparkSession, store: BucketStore, files: DataFrame, abbrevs: DataFrame,
            envelopes: DataFrame, day: datetime.date, rules: Rules = NATIONAL, commit: bool = True) -> None:
    """Bring one day's envelopes into all tables. ``files`` is the resolved manifest."""
    entries = incremental.stage_envelope_batch(spark, store, files, abbrevs, envelopes, rules)
    touched = [bucket for table, bucket, _ in entries if table == "clean"]
    changes = _session.stored(row_changes(store.read("clean", touched), store.read("clean", touched, entries)), "row-changes")
    kinds = {r["kind"]: r["count"] for r in changes.groupBy("kind").count().collect()}
    enriched, months = restated_months(store, changes, entries) if kinds else ([], [])
    if months:
        entries += enriched
        entries += _updated_reports(store, entries, months, rules)
    line = (day, envelopes.count(), *[kinds.get(k, 0) for k in ("added", "changed", "removed")], len(months))
    log = spark.createDataFrame([line], RUNS).withColumn("bucket", F.lit(day.isoformat()))
    entries += store.stage("runs", log, [day.isoformat()])
    if commit:
        store.commit((day - datetime.date(1970, 1, 1)).days, entries)


def _updated_reports(store: BucketStore, entries: list, months: list[str], rules: Rules) -> list:
    """Commit entries of the monthly report and the rankings, given the rewritten months."""
    rewritten = store.read("enriched", months, entries)
    bucket = F.concat_ws("-", "year", "month")
    monthly = reports.monthly_totals(series.after_cutoff(rewritten, rules.report_cutoff))
    found = store.stage("monthly", monthly.withColumn("bucket", bucket), months)
    sums = rewritten.groupBy("year", "month", "state", "state_code").agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ("newly_active", "newly_cured", "newly_death")])
    totals = store.stage("region_months", sums.withColumn("bucket", bucket), months)
    years = sorted({m[:4] for m in months})
    ranked = reports.all_rankings(store.read("region_months", staged=totals).where(F.col("year").isin(years)), rules)
    return found + totals + store.stage("rankings", ranked.withColumn("bucket", F.col("year")), years)


def run_days(spark: SparkSession, listings: DataFrame, envelopes: DataFrame, abbrevs: DataFrame, root: str,
             max_days: int | None = None, rules: Rules = NATIONAL) -> BucketStore:
    """Run every day that has envelopes and has not run yet, in order; at most ``max_days``."""
    _session.checkpoint_dir(spark)
    store = BucketStore(spark, root, TABLES)
    files = _session.stored(manifest.resolve(listings, rules), "manifest")
    dated = envelopes.withColumn("_day", F.to_date("fetched_at"))
    done = store.read("runs").select(F.col("run_date").alias("_day"))
    days = dated.select("_day").distinct().join(done, "_day", "left_anti").collect()
    for day in sorted(r[0] for r in days)[:max_days]:
        run_day(spark, store, files, abbrevs, dated.where(F.col("_day") == F.lit(day)).drop("_day"), day, rules)
    return store
