"""Small hand-built cases for the manifest, decoding, deltas, reports and
rankings.  Every row here is made up for the test."""

import datetime

from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.operators import decode, manifest, reports, series
from tallyflow.presets import NATIONAL

TS = datetime.datetime(2022, 1, 1, 12, 0)


def _listing(spark, items, listing_id=1):
    row = (listing_id, 7, "https://feeds.example.test/national/", TS,
           {"tree": {"items": [{"name": n, "path": p} for n, p in items]}})
    return spark.createDataFrame([row, row], schemas.FEED_LISTINGS)  # landed twice


def test_manifest_last_listed_wins_and_alias(spark):
    listing = _listing(spark, [
        ("2020-04-11T08.json", "raw/2020-04-11T08.json"),
        ("2020-04-11T17.json", "raw/2020-04-11T17.json"),
        ("2020-07-28.json", "raw/2020-07-28.json"),
        ("2020-08-01.json", "raw/2020-08-01.json"),
        ("28-07-2020.json", "raw/28-07-2020.json"),
        ("README.md", "raw/README.md"),
    ])
    got = {r.date_key: (r.path, r.manifest_pos, r.source)
           for r in manifest.resolve(listing, NATIONAL).collect()}
    base = "https://feeds.example.test/national/"
    assert got == {
        "2020-04-11": ("raw/2020-04-11T17.json", 0, base + "raw/2020-04-11T17.json"),
        "2020-07-28": ("raw/28-07-2020.json", 1, base + "raw/28-07-2020.json"),
        "2020-08-01": ("raw/2020-08-01.json", 2, base + "raw/2020-08-01.json"),
        "28-07-2020": ("raw/28-07-2020.json", 3, base + "raw/28-07-2020.json"),
        "README.md": ("raw/README.md", 4, base + "raw/README.md"),
    }


def test_alias_key_added_after_all_others(spark):
    listing = _listing(spark, [("28-07-2020.json", "a/28-07-2020.json"),
                               ("2020-08-01.json", "a/2020-08-01.json")])
    got = {r.date_key: r.manifest_pos for r in manifest.resolve(listing).collect()}
    assert got == {"28-07-2020": 0, "2020-08-01": 1, "2020-07-28": 2}


def _docs(spark, texts):
    rows = [(i, 1, f"2020-08-0{i + 1}", f"s{i}", i, 100 + i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, listing_id long, date_key string, source string, "
                                     "manifest_pos int, fetch_id long, text string")
    return decode.with_format(df)


LEGACY = ('{"value": {"state": "ot", "cured": 5, "death": 1, "confirmed": 20}},\n'
          '{"value": {"state": "wf", "cured": 2, "death": 0, "confirmed": 6}},\n'
          '{"value": {"state": "ef", "cured": 1, "death": 0, "confirmed": 3}},\n'
          '{"value": {"state": "zz", "cured": 1, "death": 0, "confirmed": 9}},\n')


def test_document_formats(spark):
    texts = [
        '[{"state_code": "03", "state_name": "Brenmoor***",',  # truncated
        '[{"state_code": "1"}] trailing text',
        '[]',
        LEGACY,
        '# plain text',
        '  [{"state_code": 25, "cured": "4", "death": null, "positive": 1.5, "notes": {"a": 1}}]\n',
        '[{"state_code": "1"}][{"state_code": "2"}]',
        '[1, 2]',
    ]
    formats = {r.k: r.format for r in _docs(spark, texts).collect()}
    assert formats == {0: "malformed", 1: "malformed", 2: "empty", 3: "legacy", 4: "malformed",
                       5: "current", 6: "malformed", 7: "malformed"}


def test_current_records_keep_number_literals_and_nulls(spark):
    docs = _docs(spark, ['[{"state_code": 25, "cured": "4", "death": null, "positive": 1.5, '
                         '"state_name": "East Fenmark", "notes": "x"}, {"state_code": "7"}]'])
    recs = decode.current_records(docs).orderBy("record_pos").collect()
    assert [(r.record_pos, r.state_code, r.state_name, r.cured, r.death, r.positive) for r in recs] == [
        (0, "25", "East Fenmark", "4", None, "1.5"), (1, "7", None, None, None, None)]


def test_legacy_lookup_and_unknown_abbreviation(spark):
    abbrevs = spark.createDataFrame(
        [("ot", "Old Tarrow", "21"), ("wf", "West Fenmark", "26"), ("ef", "East Fenmark", "25")],
        schemas.REGION_ABBREVS)
    recs = decode.legacy_records(_docs(spark, [LEGACY]), abbrevs).orderBy("record_pos").collect()
    assert len(recs) == 4  # all four records decoded, not just the first
    assert [(r.record_pos, r.state_code, r.state_name, r.positive, r.reason) for r in recs] == [
        (0, "21", "Old Tarrow", "20", None), (1, "26", "West Fenmark", "6", None),
        (2, "25", "East Fenmark", "3", None), (3, None, None, "9", "unknown_abbreviation")]


SERIES = [
    (1, "2020-04-11", "Alpha", 1, 0, 10, 10, 1, 0),
    (1, "2020-07-31", "Alpha", 50, 5, 100, 90, 49, 5),
    (1, "2020-08-01", "Alpha", 60, 6, 120, 20, 10, 1),
    (1, "2020-08-02", "Alpha", 65, 6, 118, -2, 5, 0),
    (1, "2021-01-01", "Alpha", 150, 9, 200, 82, 85, 3),
    (2, "2020-08-01", "Beta", 5, 1, 30, 30, 5, 1),
    (2, "2020-12-31", "Beta", 40, 2, 50, 20, 35, 1),
]


def _counts(spark, rows):
    data = [(c, datetime.date.fromisoformat(d), s, cu, de, po) for c, d, s, cu, de, po, *_ in rows]
    return spark.createDataFrame(data, schemas.REGION_COUNTS)


def test_deltas_gap_correction_and_year_boundary(spark):
    enriched = series.enrich(_counts(spark, SERIES).repartition(3))
    got = {(r.state_code, r.date.isoformat()): (r.newly_active, r.newly_cured, r.newly_death,
                                                r.year, r.month)
           for r in enriched.collect()}
    for c, d, _, _, _, _, na, nc, nd in SERIES:
        assert got[(c, d)] == (na, nc, nd, d[:4], d[5:7])


def test_monthly_report_after_cutoff_and_ranking_without_it(spark):
    enriched = series.enrich(_counts(spark, SERIES))
    monthly = [tuple(r) for r in reports.monthly_report(enriched).collect()]
    assert monthly == [("2020", "08", 48, 2, 20), ("2020", "12", 20, 1, 35), ("2021", "01", 82, 3, 85)]
    ranking = sorted(tuple(r) for r in reports.top_states_by_cases(enriched).collect())
    assert ranking == [("2020", "Alpha", 1, 118, 1), ("2020", "Beta", 2, 50, 2),
                       ("2021", "Alpha", 1, 82, 1)]


def test_ranking_ties_keep_all_tied_rows(spark):
    values = [100, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5]
    rows = [(i + 1, "2021-01-01", f"Region {i + 1}", 0, 0, v) for i, v in enumerate(values)]
    top = reports.top_states_by_cases(series.enrich(_counts(spark, rows)))
    ranks = sorted(r["rank"] for r in top.collect())
    assert ranks == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert top.where(F.col("state_code") == 13).count() == 0


def test_deltas_add_up_to_the_last_counter(spark, tables_root):
    import os
    from tallyflow.sources import tables
    counts = tables.region_counts(spark, os.path.join(tables_root, "sf0.01"))
    check = series.consistency(series.enrich(counts))
    nulls = counts.where(F.col("positive").isNull()).select("state_code").distinct()
    broken = check.join(nulls, "state_code", "left_anti").where(~F.col("consistent"))
    assert broken.count() == 0


def test_enrich_does_not_depend_on_partitioning(spark, tables_root):
    import os
    from tallyflow.sources import tables
    counts = tables.region_counts(spark, os.path.join(tables_root, "odd"))
    a = series.enrich(counts)
    b = series.enrich(counts.repartition(11, "date"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_gives_the_same_clean_table(spark, tables_root, tmp_path):
    import os
    from tallyflow.plans import ingest
    from tallyflow.sources import tables
    sf = os.path.join(tables_root, "sf0.001")
    args = (tables.feed_listings(spark, sf), tables.snapshot_envelopes(spark, sf),
            tables.region_abbrevs(spark, sf), str(tmp_path / "clean"), str(tmp_path / "q"))
    first = sorted(map(tuple, ingest.ingest(spark, *args).clean.collect()))
    second = sorted(map(tuple, ingest.ingest(spark, *args, run=2).clean.collect()))
    assert first == second


def test_empty_manifest_fails_before_overwriting(spark, tables_root, tmp_path):
    import os

    import pytest

    from tallyflow.plans import ingest
    from tallyflow.sources import tables
    sf = os.path.join(tables_root, "sf0.001")
    clean = str(tmp_path / "clean")
    spark.createDataFrame([(1, datetime.date(2021, 1, 1), "Alpha", 1, 1, 1)],
                          schemas.CLEAN).write.parquet(clean)
    empty = _listing(spark, []).where(F.lit(False))
    with pytest.raises(ingest.EmptyManifestError):
        ingest.ingest(spark, empty, tables.snapshot_envelopes(spark, sf),
                      tables.region_abbrevs(spark, sf), clean, str(tmp_path / "q"))
    assert spark.read.parquet(clean).count() == 1


def test_documents_must_be_arrays_of_objects(spark):
    texts = {'[{"state_code": "1"}]': "current", "[]": "empty", '[{"state_code": "1"}, null]': "malformed",
             "[null]": "malformed", "[{'state_code': '1'}]": "malformed", "[1]": "malformed"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["format"] for r in decode.with_format(docs).collect()} == texts


def test_a_change_beyond_the_counter_type_is_null(spark):
    rows = [(1, datetime.date(2022, 1, d), "a", 0, 0, p) for d, p in ((1, -2_000_000_000), (2, 2_000_000_000))]
    counts = spark.createDataFrame(rows, "state_code long, date date, state string, cured int, death int, positive int")
    assert [r["newly_active"] for r in series.enrich(counts).orderBy("date").collect()] == [-2_000_000_000, None]
