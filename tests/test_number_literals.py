from tallyflow.operators import decode


def formatted(spark, *texts):
    return decode.with_format(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_numbers_keep_their_literals(spark):
    current = ('[{"state_code": 7, "state_name": "A \\"1.0\\" 2", "cured": 1.50, "death": 1e3, "positive": -0,'
               ' "notes": [1, {"x": 2.0}]}, {"state_code": "07", "positive": null}]')
    legacy = '{"value": {"state": "a1", "cured": 1.50, "death": 12, "confirmed": 1E+2}},'
    first, second = formatted(spark, current, legacy).collect()
    assert [tuple(r) for r in first.current] == [("7", 'A "1.0" 2', "1.50", "1e3", "-0"), ("07", None, None, None, None)]
    assert tuple(second.legacy[0].value) == ("a1", "1.50", "12", "1E+2")


def test_numbers_that_json_does_not_know_stay_malformed(spark):
    # Documents damaged on purpose for the test.
    texts = ['[{"cured": 1.2.3}]', '[{"cured": 01}]', '[{"cured": 5-}]', '[1, 2]']
    assert {r.format for r in formatted(spark, *texts).collect()} == {"malformed"}


def test_long_documents(spark):
    text = "[" + ",".join(f'{{"state_code": {i}, "cured": {i}.50, "notes": "{"x" * 20} 3"}}' for i in range(20_000)) + "]"
    escapes = '[{"state_name": "' + "\\n" * 40_000 + '", "cured": 2.0}]'
    many, one = formatted(spark, text, escapes).collect()
    assert len(many.current) == 20_000 and many.current[-1].cured == "19999.50" and one.current[0].cured == "2.0"
