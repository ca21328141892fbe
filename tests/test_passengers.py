import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import features
from kiln.operators.relational import drop_nulls
from kiln.operators.stats import histogram
from kiln.plans import passengers as P
from kiln.sources.tables import read_csv, scan_csv, sink_csv
from tests.oracle import assert_matches_sql


def test_median_fill_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = [r.x for r in features.impute(df, ["x"], "median").collect()]
    assert sorted(got) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_standardize_worked_case(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)], "x double, c double")
    got = features.standardize(df, ["x", "c"]).orderBy("x").collect()
    assert [round(r.x, 6) for r in got] == [-0.92582, -0.46291, 1.38873]
    assert [r.c for r in got] == [0.0, 0.0, 0.0]


def test_one_hot_drops_first_level_and_null_is_all_false(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    out = features.one_hot_dummies(df, "c", ["a", "b"])
    assert out.columns == ["c_b"]
    assert sorted(r.c_b for r in out.collect()) == [False, False, True]


def test_sex_codes_are_exact(spark):
    df = spark.createDataFrame([("male",), ("female",), (" male",), ("MALE",), (None,)], "sex string")
    got = [r.s for r in df.select(P.map_values("sex", P.SEX_CODES).alias("s")).collect()]
    assert got == [0, 1, None, None, None]


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 3.0), (1.0, 3.0), (3.0, 3.0), (None, None)], "x double, k double")
    rows = {(r.column, r.bin): r for r in histogram(df, ["x", "k"], 3).collect()}
    assert [rows[("x", b)]["count"] for b in range(3)] == [1, 1, 1]
    assert rows[("k", 0)].lower == 2.5 and rows[("k", 2)].upper == 3.5
    assert sum(rows[("k", b)]["count"] for b in range(3)) == 3


def test_clean_median_matches_sql(spark, sf_odd, scratch_dir):
    df = P.passenger_clean_median(spark, sf_odd, out=f"{scratch_dir}/m")
    assert_matches_sql(df, P.PASSENGER_CLEAN_MEDIAN_SQL, sf_odd, ["passengers"])


def test_clean_mean_matches_sql(spark, sf_odd, scratch_dir):
    df = P.passenger_clean_mean(spark, sf_odd, out=f"{scratch_dir}/a")
    assert_matches_sql(df, P.PASSENGER_CLEAN_MEAN_SQL, sf_odd, ["passengers"])


def test_clean_drop_matches_sql(spark, sf_odd, scratch_dir):
    df = P.passenger_clean_drop(spark, sf_odd, out=f"{scratch_dir}/d")
    assert_matches_sql(df, P.PASSENGER_CLEAN_DROP_SQL, sf_odd, ["passengers"])


def test_column_stats_matches_sql(spark, sf_odd):
    assert_matches_sql(P.passenger_column_stats(spark, sf_odd), P.PASSENGER_COLUMN_STATS_SQL,
                       sf_odd, ["passengers"])


def test_histograms_match_sql(spark, sf_odd):
    df = P.passenger_histograms(spark, sf_odd)
    assert df.count() == 7 * 30
    assert_matches_sql(df, P.PASSENGER_HISTOGRAMS_SQL, sf_odd, ["passengers"])


def test_table_shape_matches_sql(spark, sf_odd):
    assert_matches_sql(P.passenger_table_shape(spark, sf_odd), P.PASSENGER_TABLE_SHAPE_SQL,
                       sf_odd, ["passengers"])


def test_column_kinds(spark, sf_odd):
    got = {r.column: (r.spark_type, r.kind) for r in P.passenger_column_kinds(spark, sf_odd).collect()}
    assert got["passenger_id"] == ("bigint", "numeric")
    assert got["survived"] == ("int", "numeric")
    assert got["name"] == ("string", "text")


def test_median_approx_rank_error(spark, sf_odd):
    got = {r.column: r for r in P.passenger_median_approx(spark, sf_odd).collect()}
    raw = spark.read.parquet(f"{sf_odd}/passengers.parquet")
    for c in ("age", "fare"):
        values = sorted(r[0] for r in raw.where(F.col(c).isNotNull()).select(c).collect())
        n = len(values)
        m = got[c].median_approx
        lo = sum(v < m for v in values)
        hi = sum(v <= m for v in values)
        assert got[c].n == n and m in values
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n


def test_pca_matches_numpy(spark, sf_odd):
    out = P.passenger_pca(spark, sf_odd).orderBy("passenger_id").toPandas()
    processed = P.clean(spark.read.parquet(f"{sf_odd}/passengers.parquet"), "median")
    pdf = processed.where(F.col("sex").isNotNull()).orderBy("passenger_id").toPandas()
    x = pdf[["pclass", "sex", "age", "sibsp", "parch", "fare"]].astype(float).to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    top = vecs[:, np.argsort(-vals)[:2]]
    for i in range(2):
        lead = np.argmax(np.abs(top[:, i]))
        if top[lead, i] < 0:
            top[:, i] *= -1
    expected = z @ top
    assert len(out) == len(pdf)
    assert np.allclose(out[["pc1", "pc2"]].to_numpy(), expected, atol=1e-8)
    assert (out["survived"].to_numpy() == pdf["survived"].to_numpy()).all()
    assert abs(out["pc1"].mean()) < 1e-9 and out["pc1"].var() >= out["pc2"].var()


def test_cleaning_without_one_port_keeps_all_columns(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/passengers.parquet").where("embarked <> 'C'")
    assert {"embarked_Q", "embarked_S"} <= set(P.clean(raw, "median").columns)
    assert P.clean(raw, "median").where("NOT embarked_Q AND NOT embarked_S").count() == 0


def test_csv_changes_no_value(spark, scratch_dir):
    # Made-up cells with everything that CSV readers tend to change.
    cells = [None, "", " ", " A ", "\t", 'say "hi", he said', '"', '""', ",", "two\nlines", "\r\n", "\r", "\n", "back\\slash", "\\",
             "\\\\", "\\n", "\\\n", "\n\\", "\\N", "\\\\N", "NA", "null", "NULL", "NaN", "nan", "#1", "a\u2028b", "\x00", "\x85", "\ufeff", "é 漢 😀", "x" * 5000]
    numbers = [None, 0.1, float("nan"), float("inf"), -float("inf"), 1e-320, -0.0, 123456789.123456789, 2.0**60]
    rows = [(i, cell, numbers[i % len(numbers)], cell) for i, cell in enumerate(cells)]
    schema = "id long, text string, number double, last string"
    first = spark.createDataFrame(rows, schema)
    for k in range(2):  # the second time from the first result
        path = sink_csv(first, f"{scratch_dir}/{k}")
        first = read_csv(spark, path, first.schema)
        assert sorted(map(repr, first.collect())) == sorted(map(repr, spark.createDataFrame(rows, schema).collect()))


def test_csv_of_one_column_keeps_nulls_and_empty_tables(spark, scratch_dir):
    rows = spark.createDataFrame([(None,), ("",), ("a",), (None,)], "text string")
    got = read_csv(spark, sink_csv(rows, f"{scratch_dir}/some"), rows.schema).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, rows.collect()))
    assert read_csv(spark, sink_csv(rows.where("false"), f"{scratch_dir}/none"), rows.schema).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_comes_back_from_csv_as_it_was(spark, data_root, folder):
    got = P.passenger_csv_ingest(spark, f"{data_root}/{folder}")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, spark.read.parquet(f"{data_root}/{folder}/passengers.parquet").collect()))


def test_foreign_csv_with_missing_words(spark, scratch_dir):
    path = f"{scratch_dir}/foreign.csv"
    with open(path, "w") as file:  # made up for the test
        file.write('id,age,name\n1,NA,"Doe, ""J"""\n2,4.5,\n3,old,null\n')
    got = scan_csv(spark, path, T.StructType.fromDDL("id long, age double, name string")).collect()
    assert [tuple(r) for r in got] == [(1, None, 'Doe, "J"'), (2, 4.5, None), (3, None, None)]


def test_dropping_nulls_keeps_nan(spark):
    rows = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.0)], "id long, x double")
    assert [r["id"] for r in drop_nulls(rows).collect()] == [1, 3]
