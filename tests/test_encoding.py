from pyspark.sql import functions as F

from tabml.operators.encoding import FittedEncoder, category_index, fit_encoder
from tabml.operators.ranking import ranked
from tabml.schema import FeatureSpec


def test_index_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r.value: r.idx for r in category_index(df, ["v"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_index_numbers_compare_as_text(spark):
    df = spark.createDataFrame([(10,), (2,), (1,)], "v int")
    got = {r.value: r.idx for r in category_index(df, ["v"]).collect()}
    assert got == {"1": 0.0, "10": 1.0, "2": 2.0}


def _spec():
    return FeatureSpec(id_col="id", label="y", numeric=("x",), one_hot=("c",), load=(),
                       ordinal=("o",), renamed={})


def test_one_hot_scale_and_unseen(spark):
    fit = spark.createDataFrame(
        [("1", "c", "p", 1.0, 0.0), ("2", "c", "q", 2.0, 0.0), ("3", "a", "p", 3.0, 1.0),
         ("4", "b", "p", 3.0, 1.0), ("5", "a", "q", 1.0, 0.0)],
        "id string, c string, o string, x double, y double")
    enc = fit_encoder(fit, _spec())
    # c: a and c tie at 2 rows -> a=0, c=1, b=2; b (last) is all zeros
    assert enc.one_hot["c"] == ["a", "c", "b"]
    assert enc.width == 2 + 1 + 1
    apply = spark.createDataFrame([("9", "c", "p", 2.0), ("10", "b", "zz", 2.0), ("11", "new", "q", 4.0)],
                                  "id string, c string, o string, x double")
    got = {r.id: r.features for r in enc.transform(apply).collect()}
    mean, std = 2.0, (0.5 * 2.0) ** 0.5  # sample deviation of 1,2,3,3,1
    assert got["9"][:3] == [0.0, 1.0, 0.0]
    assert got["10"][:3] == [0.0, 0.0, 2.0]      # last level all zeros; unseen ordinal gets k
    assert got["11"][:3] == [0.0, 0.0, 1.0]      # unseen one-hot level all zeros
    assert abs(got["11"][3] - (4.0 - mean) / std) < 1e-12


def test_standard_scale_golden(spark):
    for values, want in (([1.0, 2.0, 3.0], [-1.0, 0.0, 1.0]), ([5.0, 5.0, 5.0], [0.0, 0.0, 0.0])):
        df = spark.createDataFrame([(str(i), "a", "p", v, 0.0) for i, v in enumerate(values)],
                                   "id string, c string, o string, x double, y double")
        enc = fit_encoder(df, _spec())
        got = [r.s for r in df.select(F.array(*enc.scaled_slots())[0].alias("s")).orderBy("s").collect()]
        assert got == want


def test_encoder_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("1", "c", "p", 1.0, 0.0), ("2", "a", "q", 2.0, 1.0)],
                               "id string, c string, o string, x double, y double")
    enc = fit_encoder(df, _spec())
    enc.save(spark, f"{tmp_dir}/enc")
    back = FittedEncoder.load(spark, f"{tmp_dir}/enc")
    assert back == enc
    a = [r.features for r in enc.transform(df).orderBy("id").collect()]
    b = [r.features for r in back.transform(df).orderBy("id").collect()]
    assert a == b


def test_fitted_levels_follow_the_category_index(spark, data_root):
    from tabml.plans.common import kept_rows
    from tabml.schema import DEFAULT_SPEC
    for scale in ("sf0.01", "odd"):
        _, kept = kept_rows(spark, f"{data_root}/{scale}")
        enc = fit_encoder(kept)
        cols = list(DEFAULT_SPEC.categorical_columns(kept.schema))
        by_window = {}
        for r in category_index(kept, cols).orderBy("column_name", "idx").collect():
            by_window.setdefault(r.column_name, []).append(r.value)
        assert {**enc.one_hot, **enc.ordinal} == by_window


def test_many_levels_give_the_features_of_listed_ones(spark):
    df = (spark.range(50_000).selectExpr(
        "cast(id as string) as id", "concat('c', id % 3) as c", "concat('o', pmod(xxhash64(id), 20000)) as o", "cast(id % 7 as double) as x", "0D as y"))
    listed, stored = fit_encoder(df, _spec(), listed_levels=100_000), fit_encoder(df, _spec(), listed_levels=1000)
    assert len(listed.ordinal["o"]) == len(stored.ordinal["o"]) > 18_000 and listed.one_hot == stored.one_hot
    places = {value: float(k) for k, value in enumerate(listed.ordinal["o"])}
    rows = df.limit(3000).union(spark.createDataFrame([("new", "c1", "never seen", 1.0, 0.0), ("null", "c1", None, 1.0, 0.0)], df.schema))
    again = FittedEncoder.from_json(stored.to_json())
    got = again.transform(rows).collect()
    assert len(got) == 3002 and "_place_o" not in got[0].asDict()
    assert all(r.features[2] == places.get(r.o, float(len(places))) for r in got)


def test_ranking_across_partitions_equals_sorting(spark):
    rows = [("a" if k % 3 else "b", k * 7919 % 1000) for k in range(5000)]
    df = spark.createDataFrame([(g, v, k) for k, (g, v) in enumerate(rows)], "g string, v int, k int")
    got = ranked(df, "g", [F.desc("v"), F.asc("k")]).collect()
    for g in "ab":
        mine = sorted((r for r in got if r.g == g), key=lambda r: (-r.v, r.k))
        assert [r.idx for r in mine] == list(range(len(mine)))
