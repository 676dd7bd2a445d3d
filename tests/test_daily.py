import os

import pytest

from tallyflow import schemas, session
from tallyflow.operators import reports, series
from tallyflow.plans import daily, ingest
from tallyflow.sources import tables
from tests.helpers import rows_of


def inputs(spark, folder):
    return (tables.feed_listings(spark, folder), tables.snapshot_envelopes(spark, folder),
            tables.region_abbrevs(spark, folder))


def test_every_day_leaves_the_tables_of_a_full_run(spark, tables_root):
    listings, envelopes, abbrevs = inputs(spark, os.path.join(tables_root, "sf0.001"))
    root = session.fresh_location(spark, "daily-test")
    days = sorted(r[0] for r in envelopes.selectExpr("to_date(fetched_at)").distinct().collect())
    total = 0
    for n, day in enumerate(days, start=1):
        folders = daily.BucketStore(spark, root, daily.TABLES).current_folders("enriched")
        store = daily.run_days(spark, listings, envelopes, abbrevs, root, max_days=1)
        base = session.fresh_location(spark, "full-run")
        full = ingest.ingest(spark, listings, envelopes.where(f"to_date(fetched_at) <= '{day}'"), abbrevs,
                             f"{base}/clean", f"{base}/quarantine").clean
        assert rows_of(store.read("clean")) == rows_of(full)
        enriched = series.enrich(full.withColumn("state_code", full["state_code"].cast("long"))).cache()
        assert rows_of(store.read("enriched")) == rows_of(enriched)
        assert rows_of(store.read("monthly")) == rows_of(reports.monthly_report(enriched))
        assert rows_of(store.read("rankings")) == rows_of(reports.all_rankings(enriched))
        log = store.read("runs").where(f"run_date = '{day}'").first()
        total += log.added - log.removed
        assert total == full.count() and store.read("runs").count() == n
        now = store.current_folders("enriched")
        assert log.months == sum(now[m] != folders.get(m) for m in now)


def test_a_stopped_day_is_done_again(spark, tables_root):
    listings, envelopes, abbrevs = inputs(spark, os.path.join(tables_root, "sf0.001"))
    root = session.fresh_location(spark, "daily-stop")
    day = envelopes.selectExpr("min(to_date(fetched_at))").first()[0]
    store = daily.BucketStore(spark, root, daily.TABLES)
    first = envelopes.where(f"to_date(fetched_at) = '{day}'")
    daily.run_day(spark, store, daily.manifest.resolve(listings), abbrevs, first, day, commit=False)
    assert store.read("runs").isEmpty() and store.read("clean").isEmpty()
    daily.run_days(spark, listings, first, abbrevs, root)
    assert store.read("runs").first().added == store.read("clean").count() > 0


def test_a_day_with_odd_documents_stores_no_classified_records(spark, tables_root, monkeypatch):
    listings, envelopes, abbrevs = inputs(spark, os.path.join(tables_root, "odd"))
    stored, names = session.stored, []
    monkeypatch.setattr(session, "stored", lambda df, name: names.append(name) or stored(df, name))
    day = envelopes.selectExpr("min(to_date(fetched_at))").first()[0]
    first = envelopes.where(f"to_date(fetched_at) = '{day}'")
    store = daily.run_days(spark, listings, first, abbrevs, session.fresh_location(spark, "daily-odd"))
    assert names.count("ruled-records") == 1 and "classified-records" not in names
    base = session.fresh_location(spark, "full-run")
    full = ingest.ingest(spark, listings, first, abbrevs, f"{base}/clean", f"{base}/quarantine")
    assert rows_of(store.read("clean")) == rows_of(full.clean)
    rejects = store.read("quarantine")
    assert rows_of(rejects) == rows_of(full.rejects.select(rejects.columns))


def counts(spark, rows):
    frame = spark.createDataFrame([(c, s, p) for c, s, p in rows], "state_code long, state string, positive int")
    return frame.selectExpr("state_code", "date'2021-01-01' as date", "state", "1 as cured", "cast(null as int) as death",
                            "positive")
