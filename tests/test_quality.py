from feedforge.operators.quality import REJECT, Field, conform, split_rejects, table

SPEC = table("t", Field("a", required=True), Field("n", "bigint", required=True), Field("note"))


def test_conform_types_and_refuses_null_required(spark):
    rows = [(1, "x", "5", None), (2, None, "6", "n"), (3, "y", None, None), (4, "z", "five", None)]
    df = spark.createDataFrame(rows, "id int, a string, n string, note string")
    out = conform(df, SPEC, keep=["id"])
    assert out.columns == ["id", "a", "n", "note", REJECT]
    assert dict(out.dtypes)["n"] == "bigint"
    ok, bad = split_rejects(out)
    assert [r.id for r in ok.collect()] == [1]
    assert sorted((r.id, r[REJECT]) for r in bad.collect()) == [
        (2, "t: REQUIRED column a is null"), (3, "t: REQUIRED column n is null"), (4, "t: REQUIRED column n is null"),
    ]
