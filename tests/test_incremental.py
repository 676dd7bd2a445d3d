import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow.operators import decode, manifest, quality, reports, series
from tallyflow.plans import incremental, ingest, merge, pipeline
from tallyflow.sources import tables
from tallyflow.streaming import counts, records
from tallyflow.streaming import ingest as ingest_stream
from tallyflow.streaming.state import BucketStore
from tests.helpers import rows_of


@pytest.fixture
def sf(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _full_ingest(spark, sf, tmp_path):
    return ingest.ingest(spark, tables.feed_listings(spark, sf), tables.snapshot_envelopes(spark, sf),
                         tables.region_abbrevs(spark, sf), str(tmp_path / "clean"),
                         str(tmp_path / "quarantine"))


def test_incremental_ingest_survives_stops(spark, sf, tmp_path):
    listings, envelopes = tables.feed_listings(spark, sf), tables.snapshot_envelopes(spark, sf)
    abbrevs = tables.region_abbrevs(spark, sf)
    root = str(tmp_path / "state")
    # Stop after one batch.
    incremental.run_batches(spark, listings, envelopes, abbrevs, root, max_batches=1)
    store = incremental.ingest_store(spark, root)
    assert len(store.committed_batches()) == 1
    # Stop in the middle of the next batch: its files are written, its commit is not.
    keyed = envelopes.withColumn("_b", incremental.fetch_day(F.col("fetched_at")))
    days = sorted(r[0] for r in keyed.select("_b").distinct().collect())
    pending = [d for d in days if d not in store.committed_batches()]
    files = manifest.resolve(listings).checkpoint()
    incremental.apply_envelope_batch(spark, store, files, abbrevs,
                                     keyed.where(F.col("_b") == pending[0]).drop("_b"),
                                     pending[0], commit=False)
    assert pending[0] not in store.committed_batches()
    assert incremental.pending(store, keyed.where(F.col("_b") == pending[0])).count() > 0
    # Restart: the half-written batch is redone, the committed one skipped.
    store = incremental.run_batches(spark, listings, envelopes, abbrevs, root)
    assert store.committed_batches() == set(days)
    full = _full_ingest(spark, sf, tmp_path)
    assert rows_of(incremental.clean_table(store)) == rows_of(full.clean)
    want_rejects = full.rejects.select(*incremental.QUARANTINE_SCHEMA.fieldNames())
    assert rows_of(incremental.quarantine_table(store)) == rows_of(want_rejects)
    # A rerun over the same input changes nothing.
    again = incremental.run_batches(spark, listings, envelopes, abbrevs, root)
    assert rows_of(incremental.clean_table(again)) == rows_of(full.clean)


def test_envelopes_of_a_day_already_applied_are_still_read(spark, sf, tmp_path):
    listings, envelopes = tables.feed_listings(spark, sf), tables.snapshot_envelopes(spark, sf)
    abbrevs, root = tables.region_abbrevs(spark, sf), str(tmp_path / "state")
    days = sorted(r[0] for r in envelopes.select(incremental.fetch_day(F.col("fetched_at"))).distinct().collect())
    newer = incremental.fetch_day(F.col("fetched_at")) >= days[len(days) // 2]
    half = F.col("fetch_id") % 2 == 0
    # Half of the later days first, then earlier days, then the rest of all days.
    for part in (newer & half, ~newer & half, F.lit(True)):
        store = incremental.run_batches(spark, listings, envelopes.where(part), abbrevs, root)
    full = _full_ingest(spark, sf, tmp_path)
    assert rows_of(incremental.clean_table(store)) == rows_of(full.clean)


def test_new_stream_checkpoint_over_old_state_loses_nothing(spark, sf, tmp_path):
    envelopes, landing = tables.snapshot_envelopes(spark, sf), str(tmp_path / "landing")
    lookups = tables.feed_listings(spark, sf), tables.region_abbrevs(spark, sf)
    for i in range(2):
        envelopes.where(F.col("fetch_id") % 2 == i).write.mode("append").parquet(landing)
        store = ingest_stream.run_snapshot_stream(spark, landing, *lookups, str(tmp_path / "state"),
                                                  str(tmp_path / f"checkpoint-{i}"), files_per_batch=4)
    full = _full_ingest(spark, sf, tmp_path)
    assert rows_of(incremental.clean_table(store)) == rows_of(full.clean)


def test_readers_take_the_latest_commit_whatever_its_batch(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path), {"t": T.StructType([T.StructField("v", T.LongType())])})
    for batch, value in ((5, 1), (3, 2)):
        rows = spark.createDataFrame([(value, "a")], "v long, bucket string")
        store.commit(batch, store.stage("t", rows, ["a"]), "one")
    assert [r["v"] for r in store.read("t").collect()] == [2]
    assert store.committed_batches("one") == {3, 5} and store.committed_batches("two") == set()


def _split_append(df, key, target, parts):
    keyed = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(target)


def test_record_stream_restarts_and_matches_batch(spark, sf, tmp_path):
    recs = tables.snapshot_records(spark, sf)
    landing = str(tmp_path / "landing")
    keyed = recs.withColumn("_h", F.pmod(F.xxhash64("source_seq"), F.lit(2)))
    _split_append(keyed.where("_h = 0").drop("_h"), "record_id", landing, 2)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    records.run_records_stream(spark, landing, state, ckpt, code_buckets=4)
    # More files land after the stop, some with earlier files' sequence numbers.
    _split_append(keyed.where("_h = 1").drop("_h"), "record_id", landing, 2)
    store = records.run_records_stream(spark, landing, state, ckpt, code_buckets=4)
    classified = quality.classify(recs)
    assert rows_of(records.clean_table(store)) == rows_of(quality.clean_rows(classified))
    assert rows_of(records.quarantine_table(store)) == rows_of(quality.rejected_rows(classified))


def test_counts_stream_in_any_order_matches_batch(spark, sf, tmp_path):
    rows = tables.region_counts(spark, sf)
    landing = str(tmp_path / "landing")
    newest_first = rows.withColumn("_h", (F.col("date") < F.lit("2021-06-01").cast("date")).cast("int"))
    _split_append(newest_first.where("_h = 0").drop("_h"), "state_code", landing, 2)
    loc, ckpt = str(tmp_path / "enriched"), str(tmp_path / "ckpt")
    counts.run_enrich_stream(spark, landing, loc, ckpt)
    _split_append(newest_first.where("_h = 1").drop("_h"), "state_code", landing, 2)
    out = counts.run_enrich_stream(spark, landing, loc, ckpt)
    assert rows_of(out) == rows_of(series.enrich(rows))


def test_late_merge_rewrites_only_affected_months(spark, sf, tmp_path):
    rows = tables.region_counts(spark, sf)
    code = rows.select("state_code").first()[0]
    dates = sorted(r[0] for r in rows.where(F.col("state_code") == code).select("date").collect())
    late_day = dates[len(dates) // 2]
    late = rows.where((F.col("state_code") == code) & (F.col("date") == F.lit(late_day)))
    loc = str(tmp_path / "enriched")
    merge.publish_initial(spark, rows.join(late, on=["state_code", "date"], how="left_anti"), loc)

    def month_files():
        out = {}
        for d, _, fs in os.walk(loc):
            for f in fs:
                if f.endswith(".parquet"):
                    out[os.path.join(d, f)] = os.path.relpath(d, loc)
        return out

    before = month_files()
    result = merge.merge_late_rows(spark, loc, late)
    after = month_files()
    rewritten = {f"year={y}/month={m}" for y, m in result.rewritten_months.collect()}
    assert f"year={late_day:%Y}/month={late_day:%m}" in rewritten
    assert len(rewritten) <= 2
    for path, month in before.items():
        if month not in rewritten:
            assert path in after
    assert rows_of(result.table) == rows_of(series.enrich(rows))
    # Applying the same late rows again rewrites nothing.
    again = merge.merge_late_rows(spark, loc, late)
    assert again.rewritten_months.count() == 0
    assert set(month_files()) == set(after)


def test_ingest_quarantine_holds_documents_and_unknown_abbreviations(spark, tables_root, tmp_path):
    odd = os.path.join(tables_root, "odd")
    result = _full_ingest(spark, odd, tmp_path)
    files, formatted = ingest.decode_documents(spark, tables.feed_listings(spark, odd),
                                               tables.snapshot_envelopes(spark, odd),
                                               materialize=False)
    malformed = decode.malformed(formatted).count()
    unknown = decode.legacy_records(formatted, tables.region_abbrevs(spark, odd)).where(
        F.col("reason").isNotNull()).count()
    reasons = {r.reason: r["count"] for r in result.rejects.groupBy("reason").count().collect()}
    assert reasons.get("malformed_document", 0) == malformed > 0
    assert reasons.get("unknown_abbreviation", 0) == unknown
    decoded = decode.decoded_records(formatted, tables.region_abbrevs(spark, odd)).count()
    record_rejects = sum(v for k, v in reasons.items()
                         if k not in ("malformed_document", "unknown_abbreviation"))
    assert result.clean.count() + record_rejects == decoded


def test_monthly_stream_restarts_and_matches_report(spark, sf, tmp_path):
    rows = tables.region_counts(spark, sf)
    landing = str(tmp_path / "landing")
    late = (F.col("date") < F.lit("2021-01-01").cast("date")).cast("int")
    keyed = rows.withColumn("_h", late)
    _split_append(keyed.where("_h = 0").drop("_h"), "state_code", landing, 2)
    paths = [str(tmp_path / p) for p in ("enriched", "monthly", "ckpt")]
    counts.run_monthly_stream(spark, landing, *paths)
    _split_append(keyed.where("_h = 1").drop("_h"), "state_code", landing, 2)
    out = counts.run_monthly_stream(spark, landing, *paths)
    assert rows_of(out) == rows_of(reports.monthly_report(series.enrich(rows)))


def test_monthly_totals_survive_a_stop_between_merge_and_refresh(spark, sf, tmp_path):
    rows = tables.region_counts(spark, sf)
    enriched, monthly = str(tmp_path / "enriched"), str(tmp_path / "monthly")
    late = F.col("date") >= F.lit("2022-01-01").cast("date")
    merge.publish_initial(spark, rows.where(~late), enriched)
    merge.merge_late_rows(spark, enriched, rows.where(late))  # the stop comes here
    again = merge.merge_late_rows(spark, enriched, rows.where(late))
    assert again.rewritten_months.count() == 0
    counts.refresh_monthly(spark, enriched, monthly, again.affected_months)
    want = reports.monthly_report(series.enrich(rows)).where("year = '2022'")
    got = spark.read.schema(schemas.MONTHLY).parquet(monthly).where("year = '2022'")
    assert rows_of(got.select(want.columns)) == rows_of(want)


def test_two_versions_of_a_key_in_one_late_batch_leave_one_row(spark, tmp_path):
    kind = "state_code long, date date, state string, cured int, death int, positive int"
    day, location = datetime.date(2022, 1, 2), str(tmp_path / "enriched")
    merge.publish_initial(spark, spark.createDataFrame([(1, day, "a", 0, 0, 5)], kind), location)
    late = [(1, datetime.date(2022, 1, 3), "a", 0, 0, n) for n in (7, 9, 8)]
    result = merge.merge_late_rows(spark, location, spark.createDataFrame(late, kind))
    assert sorted((r["date"].day, r["positive"], r["newly_active"]) for r in result.table.collect()) == \
        [(2, 5, 5), (3, 9, 4)]


def test_a_merge_reads_its_late_rows_once(spark, tmp_path):
    kind = "state_code long, date date, state string, cured int, death int, positive int"
    location, read = str(tmp_path / "enriched"), spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    rows = [(1, datetime.date(2022, 1, day), "a", 0, 0, day) for day in (1, 2, 3)]
    merge.publish_initial(spark, spark.createDataFrame(rows[:1], kind), location)
    late = spark.createDataFrame(spark.sparkContext.parallelize(rows[1:], 1).map(noted), kind)
    assert merge.merge_late_rows(spark, location, late).table.count() == 3
    assert read.value == 2


def test_a_merge_stores_the_rows_of_its_regions_once(spark, tmp_path, monkeypatch):
    kind = "state_code long, date date, state string, cured int, death int, positive int"
    rows = [(code, datetime.date(2022, 1, day), "a", 0, 0, day) for code in (1, 2) for day in (1, 2, 3)]
    location, kept, stored = str(tmp_path / "enriched"), {}, merge._session.stored

    def counted(df, name):
        kept[name] = (found := stored(df, name)).count()
        return found

    merge.publish_initial(spark, spark.createDataFrame(rows[:1] + rows[3:], kind), location)
    monkeypatch.setattr(merge._session, "stored", counted)
    result = merge.merge_late_rows(spark, location, spark.createDataFrame(rows[1:3], kind))
    assert rows_of(result.table) == rows_of(series.enrich(spark.createDataFrame(rows, kind)))
    assert sum(kept.values()) == 2 + 3 + 3  # late rows, their region's rows and the other region's


def test_documents_of_earlier_batches_are_not_decoded_again(spark, sf, tmp_path, monkeypatch):
    envelopes, decoded, with_format = tables.snapshot_envelopes(spark, sf), [], decode.with_format

    def counted(docs):
        decoded.append(docs.count())
        return with_format(docs)

    monkeypatch.setattr(decode, "with_format", counted)
    files = manifest.resolve(tables.feed_listings(spark, sf))
    store = incremental.ingest_store(spark, str(tmp_path / "state"))
    for batch in (0, 1):
        part = envelopes.where(F.col("fetch_id") % 2 == batch)
        incremental.apply_envelope_batch(spark, store, files, tables.region_abbrevs(spark, sf), part, batch)
        latest = decode.latest_fetch_per_path(part)
        assert decoded.pop() == files.join(latest, ["listing_id", "path"]).count() > 0 and not decoded


def test_state_with_undecoded_documents_is_refused(spark, tmp_path):
    root = str(tmp_path / "state")
    incremental.ingest_store(spark, root).commit(0, [("docs", "2022-01", f"{root}/docs/part-0")])
    with pytest.raises(ValueError, match="undecoded"):
        incremental.ingest_store(spark, root)


def test_each_refresh_keeps_its_rejects_and_writes_its_reports(spark, sf, tmp_path):
    base = str(tmp_path / "base")
    sources = (tables.feed_listings(spark, sf), tables.snapshot_envelopes(spark, sf), tables.region_abbrevs(spark, sf))
    for _ in range(2):
        result = pipeline.full_refresh(spark, *sources, base, "tallyflow_test", "refreshed")
    runs = {r["run"]: r["count"] for r in spark.read.parquet(f"{base}/quarantine").groupBy("run").count().collect()}
    assert set(runs) == {1, 2} and runs[1] == runs[2]
    assert rows_of(result.monthly) == rows_of(reports.monthly_report(result.enriched))
    stored = spark.read.parquet(f"{base}/missing")
    assert rows_of(stored) == rows_of(decode.missing_files(manifest.resolve(sources[0]), sources[1]))


def test_skipped_batch_rows_are_reported(spark, tmp_path):
    kind = "state_code long, date date, state string, cured int, death int, positive int"
    day, target = datetime.date(2022, 1, 2), str(tmp_path / "history")
    spark.createDataFrame([(1, day, "old", 0, 0, 5)], kind).write.parquet(target)
    batch = spark.createDataFrame([(1, day, "new", 0, 0, 6), (2, day, "new", 0, 0, 7)], kind)
    result = merge.insert_new_keys(spark, target, batch, skipped_path=str(tmp_path / "skipped"))
    assert sorted(r["state"] for r in result.table.collect()) == ["new", "old"]
    assert [(r["state_code"], r["positive"]) for r in spark.read.parquet(str(tmp_path / "skipped")).collect()] == [(1, 6)]


def test_written_buckets_are_found_without_reading_rows(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path), {"t": T.StructType([T.StructField("v", T.LongType())])})
    names, tracker = ["2021-03", "invalid", "a b%3A:+/c"], spark.sparkContext.statusTracker()
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "v long, bucket string")
    spark.sparkContext.setJobGroup("stage", "writes only")
    try:
        entries = store.stage("t", rows, [*names, "2021-04"])
        jobs = tracker.getJobIdsForGroup("stage")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert [(bucket, folder is not None) for _, bucket, folder in entries] == [
        *[(name, True) for name in names], ("2021-04", False)]
    assert [e[2] for e in store.stage("t", rows.where("v < 0"), names)] == [None] * 3
