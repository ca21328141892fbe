"""Saved models, price prediction, cross-validation and exact trees."""

import math
import random

import pytest
from pyspark.sql import functions as F
from kiln.operators.splits import assign_folds
from kiln.operators.stats import exact_medians
from kiln.plans import cars, weather
from kiln.sources.tables import read_table


def test_saved_weather_model_codes_and_fills_by_its_train_days(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.1"
    got = weather.weather_saved_model_scoring(spark, base, f"{scratch_dir}/out")
    days = read_table(spark, base, "weather_days")
    train = got.where("split = 'train'").select("day").join(days, "day").toPandas()
    levels = {c: sorted(train[c].unique()) for c in weather.FEATURES}
    means = {c: train[c].map(levels[c].index).mean() for c in weather.FEATURES}
    raw = {r["day"]: r for r in days.collect()}
    rows = got.collect()
    assert len(rows) == len(raw)
    for r in rows:
        for c in weather.FEATURES:
            value = raw[r["day"]][c]
            expected = levels[c].index(value) if value in levels[c] else means[c]
            assert math.isclose(r[c], expected)
    test = [(r["prediction"], raw[r["day"]]["decision"]) for r in rows if r["split"] == "test"]
    usual = train["decision"].mode()[0]
    assert sum(p == d for p, d in test) > sum(d == usual for _, d in test)


def test_saved_weather_model_decides_a_day_alone_as_among_others(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    weather.save_weather_model(spark, base, f"{scratch_dir}/model")
    # Made up for the test: a null, and words no train day has.
    odd = spark.createDataFrame([(-1, None, "Hot", "High", "Weak"), (-2, "Hail", "HOT", "", "Strong")],
                                "day long, outlook string, temperature string, humidity string, wind string")
    days = read_table(spark, base, "weather_days").select(odd.columns).unionByName(odd)
    among = {r["day"]: r for r in weather.decide_days(days, f"{scratch_dir}/model").collect()}
    assert len(among) == days.count()
    for day in (-1, -2, 1):
        alone = weather.decide_days(days.where(F.col("day") == day), f"{scratch_dir}/model").collect()
        assert alone == [among[day]]


def test_price_model_beats_the_mean_price(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.1"
    got = cars.car_missing_price_prediction(spark, base, f"{scratch_dir}/out").toPandas()
    offers = read_table(spark, base, "car_offers").select("offer_id", "selling_price").toPandas().set_index("offer_id")
    priced = int(offers["selling_price"].notna().sum())
    assert set(got.loc[got.part == "unpriced", "offer_id"]) == set(offers.index[offers["selling_price"].isna()])
    test = got[got.part == "test"]
    assert len(test) == priced - math.floor(0.7 * priced) and got["predicted_price"].notna().all()
    assert (test["selling_price"].to_numpy() == offers.loc[test["offer_id"], "selling_price"].to_numpy()).all()
    errors = spark.read.parquet(f"{scratch_dir}/out/errors").first()
    assert errors["n"] == len(test) and errors["mean_error"] < 0.8 * errors["mean_error_of_mean"]


def test_price_model_takes_values_it_never_saw(spark, data_root, scratch_dir):
    offers = read_table(spark, f"{data_root}/sf0.001", "car_offers")
    cars.save_price_model(offers.where("selling_price IS NOT NULL"), f"{scratch_dir}/model")
    # Made up for the test.
    odd = offers.limit(1).withColumns({"brand": F.lit("Unheard-of"), "fuel": F.lit(None).cast("string"), "km_driven": F.lit(None).cast("long")})
    assert cars.predict_prices(odd, f"{scratch_dir}/model").first()["predicted_price"] > 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_folds_depend_on_ids_alone(spark, partitions):
    rows = spark.range(103).repartition(partitions)
    folds = {r["id"]: r["fold"] for r in assign_folds(rows, "id", 5, seed=1).collect()}
    assert folds == {r["id"]: r["fold"] for r in assign_folds(spark.range(103).orderBy(F.desc("id")), "id", 5, seed=1).collect()}
    sizes = [list(folds.values()).count(f) for f in range(5)]
    assert sorted(sizes) == [20, 20, 21, 21, 21]


def test_medians_match_sorting(spark):
    rng = random.Random(3)
    inf = float("inf")
    columns = {
        "even": [1.0, 2.0, 3.0, 10.0], "odd": [5.0, -1.0, 2.0], "one": [7.0], "none": [], "ties": [2.0] * 50 + [3.0] * 50,
        "wide": [rng.choice([1e-300, 1e300, -1e300, 1.0]) * rng.random() for _ in range(501)],
        "close": [1.0 + k * 2.0**-52 for k in range(64)], "endless": [-inf, 1.0, 2.0, 4.0, inf, inf],
        "many": [rng.gauss(0, 1) for _ in range(2000)], "top": [-1.7e308, 1.7e308, 1.0, 2.0],
    }
    n = max(map(len, columns.values()))
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    expected = {c: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2 if v else None for c, v in columns.items()}
    assert exact_medians(df, list(columns)) == expected
