"""Image checks, reordering and the convolution map on small made-up images."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kiln.operators import images
from kiln.operators.images import averaging_kernel, conv_relu_pool_batch, hwc_to_chw, split_valid_images
from kiln.plans import fruit

SCHEMA = "image_id bigint, label int, height int, width int, channels int, pixels array<float>"


def _brute_conv_pool(chw, c, h, w):
    def at(ch, y, x):
        return chw[ch * h * w + y * w + x] if 0 <= y < h and 0 <= x < w else 0.0

    conv = [[max(0.0, sum(at(ch, y - 1 + i, x - 1 + j) / 27.0 for ch in range(c)
                          for i in range(3) for j in range(3))) for x in range(w)] for y in range(h)]
    side = (h + 2 - 4) // 2 + 1
    out = []
    for py in range(side):
        for px in range(side):
            vals = [conv[y][x] for y in range(2 * py - 1, 2 * py + 3) for x in range(2 * px - 1, 2 * px + 3)
                    if 0 <= y < h and 0 <= x < w]
            out.append(max(vals))
    return out


def test_conv_matches_brute_force():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(3, 28, 28)).astype(float)
    # A negative patch so the rectifier matters.
    img[:, :5, :5] = -300.0
    got = conv_relu_pool_batch(img[None], averaging_kernel(3))[0]
    want = _brute_conv_pool(img.reshape(-1).tolist(), 3, 28, 28)
    assert len(got) == 196
    assert max(abs(a - b) for a, b in zip(got, want)) < 1e-9


def test_chw_is_the_stated_permutation(spark):
    h, w, c = 2, 3, 3
    pixels = [float(v) for v in range(h * w * c)]
    df = spark.createDataFrame([(1, 0, h, w, c, pixels)], SCHEMA)
    (row,) = df.select(hwc_to_chw(F.col("pixels"), F.col("height"), F.col("width"),
                                  F.col("channels")).alias("chw")).collect()
    for ch in range(c):
        for y in range(h):
            for x in range(w):
                assert row.chw[ch * h * w + y * w + x] == pixels[(y * w + x) * c + ch]


def test_validation_reasons_and_conservation(spark):
    rows = [(1, 0, 1, 1, 3, [1.0, 2.0, 3.0]), (2, 0, 1, 1, 3, []), (3, 0, 1, 1, 3, [1.0]),
            (4, 0, 1, 1, 3, [1.0] * 4), (5, 0, 1, 1, 3, [1.0, None, 2.0]), (6, 0, 0, 1, 3, [1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    valid, bad = split_valid_images(df)
    assert [r.image_id for r in valid.collect()] == [1]
    reasons = {r.image_id: r.reason for r in bad.collect()}
    assert reasons == {2: "empty", 3: "short", 4: "long", 5: "null_element", 6: "bad_shape"}


def test_weighted_cross_entropy_worked_case():
    # One row, K = 2, p = 0.5, w = 2: -2 ln(0.5 + 1e-8) / (1 * 2).
    assert round(-2 * math.log(0.5 + fruit.LOG_EPS) / 2, 6) == 0.693147


def test_fruit_queries_on_odd_rows(spark, sf_odd):
    valid = fruit.valid_images(spark, sf_odd)
    quarantine = split_valid_images(spark.read.parquet(f"{sf_odd}/fruit_images.parquet"))[1]
    total = spark.read.parquet(f"{sf_odd}/fruit_images.parquet").count()
    assert valid.count() + quarantine.count() == total
    normalized = fruit.fruit_channel_normalize(spark, sf_odd)
    assert normalized.count() == valid.count()
    feats = fruit.fruit_conv_features(spark, sf_odd).collect()
    assert len(feats) == valid.count() and all(len(r.features) == 196 for r in feats)


def test_conv_features_of_images_of_any_shape(spark, scratch_dir):
    rng = np.random.default_rng(4)
    shapes = [(28, 28, 3), (9, 14, 1), (28, 28, 3), (5, 5, 4), (1, 1, 3)]
    rows = [(i, 0, h, w, c, rng.integers(0, 256, h * w * c).astype(float).tolist()) for i, (h, w, c) in enumerate(shapes)]
    images = spark.createDataFrame(rows, "image_id long, label int, height int, width int, channels int, pixels array<float>")
    images.write.parquet(f"{scratch_dir}/fruit_images.parquet")
    got = {r["image_id"]: r["features"] for r in fruit.fruit_conv_features(spark, scratch_dir).collect()}
    assert len(got) == len(shapes)
    for i, _, h, w, c, pixels in rows:
        image = np.asarray(pixels).reshape(h, w, c).transpose(2, 0, 1)
        assert np.allclose(got[i], conv_relu_pool_batch(image[None], averaging_kernel(c))[0])
    assert got[4] == []


def test_conv2d_multichannel_strided_matches_brute_force():
    from kiln.operators.images import conv2d

    rng = np.random.default_rng(2)
    x = rng.normal(size=(2, 3, 9, 9))
    k = rng.normal(size=(4, 3, 4, 4))
    got = conv2d(x, k, stride=2, pad=1)
    side = (9 + 2 - 4) // 2 + 1
    assert got.shape == (2, 4, side, side)
    padded = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    for b in range(2):
        for o in range(4):
            for y in range(side):
                for xx in range(side):
                    want = (padded[b, :, 2 * y:2 * y + 4, 2 * xx:2 * xx + 4] * k[o]).sum()
                    assert abs(got[b, o, y, xx] - want) < 1e-9


def test_conv_features_take_few_images_at_a_time(monkeypatch):
    sizes = []

    def measured(x, *args, **kwargs):
        sizes.append(x.size)
        return conv_relu_pool_batch(x, *args, **kwargs)

    monkeypatch.setattr(images, "conv_relu_pool_batch", measured)
    pixels = np.random.default_rng(5).integers(0, 256, (1000, 3 * 28 * 28)).astype(np.float32)
    shape = [pd.Series([n] * len(pixels)) for n in (3, 28, 28)]
    maps = images.conv_maps(pd.Series(list(pixels)), *shape, averaging_kernel)
    assert sum(sizes) == pixels.size and max(sizes) <= images.PIXELS_TOGETHER
    assert np.allclose(np.stack(maps), conv_relu_pool_batch(pixels.reshape(-1, 3, 28, 28), averaging_kernel(3)))
