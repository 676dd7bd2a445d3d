import datetime

from tallyflow.operators import continuity


def test_records_are_matched_by_counters_that_enclose_theirs(spark):
    def day(n):
        return datetime.date(2021, 3, n)

    # Counters of four regions around a day, made up for the test.
    series = {1: (100, 120), 2: (5000, 5100), 3: (5050, 5200), 4: (900, 850)}
    known = [("f", code, day(n), 0, 1, count) for code, counts in series.items() for n, count in zip((1, 4), counts)]
    known += [("g", 5, day(1), 0, 1, 100), ("f", 6, day(1), 0, 1, 300)]
    unknown = [(1, "f", day(2), 0, 1, 110), (2, "f", day(2), 0, 1, 5060), (3, "f", day(2), 0, 1, 5150),
               (4, "f", day(3), 0, 1, 850), (5, "f", day(3), 0, 2, 110), (6, "g", day(2), 0, 1, 100),
               (7, "f", day(4), 0, 1, 120), (8, "f", day(2), 0, 1, 300), (9, "f", day(2), None, 1, 110)]
    counters = "cured int, death int, positive int"
    got = continuity.match_by_counters(
        spark.createDataFrame(unknown, f"record_id long, feed string, date date, {counters}"),
        spark.createDataFrame(known, f"feed string, state_code int, date date, {counters}"))
    assert {r["record_id"]: (r["fits"], r["state_code"]) for r in got.collect()} == {
        1: (1, 1), 2: (2, None), 3: (1, None), 4: (1, 4), 5: (0, None), 6: (0, None), 7: (0, None), 8: (0, None),
        9: (0, None)}


def test_equal_counters_stay_open(spark):
    known = [("f", code, datetime.date(2021, 3, n), 0, 0, 0) for code in range(300) for n in (1, 3)]
    unknown = [(i, "f", datetime.date(2021, 3, 2), 0, 0, 0) for i in range(300)]
    counters = "cured int, death int, positive int"
    got = continuity.match_by_counters(
        spark.createDataFrame(unknown, f"record_id long, feed string, date date, {counters}"),
        spark.createDataFrame(known, f"feed string, state_code int, date date, {counters}"))
    assert {(r["fits"], r["state_code"]) for r in got.collect()} == {(300, None)}
