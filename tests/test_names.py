import random

from tallyflow.operators import names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    rng = random.Random(3)

    def some(number, longest):
        return ["".join(rng.choices("abé😀", k=rng.randrange(1, longest))) for _ in range(number)]

    national = some(60, 12) + [""]
    raw = some(300, 14) + [n[::-1] for n in national]
    want = {}
    for name in set(raw) - set(national) - {""}:
        best = min((distance(name, n), n) for n in national)
        if best[0] <= 2:
            want[name] = best[::-1]
    records = spark.createDataFrame([(n,) for n in [*raw, None]], "state_name string")
    abbrevs = spark.createDataFrame([(n,) for n in [*national, None]], "region_name string")
    got = names.suggest_fixes(records, abbrevs).collect()
    assert {r["raw_name"]: (r["suggestion"], r["distance"]) for r in got} == want and len(want) > 100
