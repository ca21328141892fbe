"""Image tables: one row per image with its pixels as a flat array.

Checks, reordering and per-channel normalization are array expressions that
run in the JVM.  The convolution feature map needs tens of thousands of
multiply-adds per image, so it runs as an Arrow-batched pandas function that
processes a whole batch of images with numpy array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pixel values worked on at a time; the steps in between take about ten times their memory.
PIXELS_TOGETHER = 1 << 20


def pixel_problem(pixels: Column, height: Column, width: Column, channels: Column) -> Column:
    """Why a pixel array does not fit its shape, or null when it does."""
    expected = height * width * channels
    n = F.size(pixels)
    return (F.when((height <= 0) | (width <= 0) | (channels <= 0), F.lit("bad_shape"))
            .when(pixels.isNull() | (n == 0), F.lit("empty"))
            .when(n < expected, F.lit("short"))
            .when(n > expected, F.lit("long"))
            .when(F.exists(pixels, lambda x: x.isNull()), F.lit("null_element")))


def split_valid_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose pixel array fits its shape, and the others with a ``reason``."""
    reason = pixel_problem(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"))
    checked = images.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return valid, checked.where(F.col("reason").isNotNull())


def hwc_to_chw(pixels: Column, height: Column, width: Column, channels: Column) -> Column:
    """Element c*H*W + y*W + x of the result is element (y*W + x)*C + c of ``pixels``."""
    plane = height * width
    size = plane * channels

    def pick(i: Column) -> Column:
        c, rest = F.floor(i / plane), i % plane
        # Out-of-range reads give null; the optimizer may evaluate this before
        # the shape check has removed rows whose array is too short.
        return F.try_element_at(pixels, (rest * channels + c + 1).cast("int"))

    return F.transform(F.sequence(F.lit(0), size - 1), pick)


def channel_moments(chw_images: DataFrame, chw: str = "chw") -> DataFrame:
    """``(channel, mean, var)``: population moments of every channel over all images.

    Values are exploded and aggregated in the same stage, each task keeping
    one running total per channel, so nothing but three rows leaves a task.
    """
    plane = F.col("height") * F.col("width")
    long = chw_images.select(plane.alias("_plane"), F.posexplode(chw).alias("_i", "_x"))
    return long.groupBy(F.floor(F.col("_i") / F.col("_plane")).cast("int").alias("channel")).agg(
        F.avg(F.col("_x").cast("double")).alias("mean"),
        F.var_pop(F.col("_x").cast("double")).alias("var"))


def normalize_channels(chw_images: DataFrame, moments: DataFrame, chw: str = "chw",
                       out: str = "normalized", eps: float = 1e-5, gamma: float = 1.0,
                       beta: float = 0.0) -> DataFrame:
    """Add ``out``: gamma * (x - mean_c) / sqrt(var_c + eps) + beta per element, as float.

    ``moments`` has one row per channel; it enters as one scalar subquery
    held in a column, which the element function reads.
    """
    stats = moments.agg(F.map_from_entries(F.collect_list(F.struct(
        "channel", F.struct("mean", "var")))).alias("m")).scalar()
    plane = F.col("height") * F.col("width")

    def norm(x: Column, i: Column) -> Column:
        s = F.element_at(F.col("_moments"), F.floor(i / plane).cast("int"))
        z = (x.cast("double") - s["mean"]) / F.sqrt(s["var"] + F.lit(eps))
        return (F.lit(gamma) * z + F.lit(beta)).cast("float")

    return (chw_images.withColumn("_moments", stats)
            .withColumn(out, F.transform(F.col(chw), norm)).drop("_moments"))


def conv2d(x: np.ndarray, kernel: np.ndarray, stride: int = 1, pad: int = 0) -> np.ndarray:
    """Zero-padded cross-correlation without bias: ``x`` (B, C, H, W), ``kernel``
    (O, C, k, k) -> (B, O, H', W') with side int((n + 2p - k) / s) + 1."""
    b, c, h, w = x.shape
    o, _, k, _ = kernel.shape
    padded = np.zeros((b, c, h + 2 * pad, w + 2 * pad), dtype=np.float64)
    padded[:, :, pad:pad + h, pad:pad + w] = x
    oh, ow = (h + 2 * pad - k) // stride + 1, (w + 2 * pad - k) // stride + 1
    out = np.zeros((b, o, oh, ow), dtype=np.float64)
    for i in range(k):
        for j in range(k):
            patch = padded[:, :, i:i + stride * (oh - 1) + 1:stride, j:j + stride * (ow - 1) + 1:stride]
            out += np.einsum("bchw,oc->bohw", patch, kernel[:, :, i, j])
    return out


def max_pool2d(x: np.ndarray, size: int, stride: int, pad: int) -> np.ndarray:
    """Max pool over (B, C, H, W); padded places hold minus infinity, so they are never chosen."""
    b, c, h, w = x.shape
    oh, ow = (h + 2 * pad - size) // stride + 1, (w + 2 * pad - size) // stride + 1
    if oh < 1 or ow < 1:
        return np.empty((b, c, 0, 0))
    framed = np.full((b, c, h + 2 * pad, w + 2 * pad), -np.inf)
    framed[:, :, pad:pad + h, pad:pad + w] = x
    out = np.full((b, c, oh, ow), -np.inf)
    for i in range(size):
        for j in range(size):
            out = np.maximum(out, framed[:, :, i:i + stride * (oh - 1) + 1:stride,
                                         j:j + stride * (ow - 1) + 1:stride])
    return out


def conv_relu_pool_batch(images: np.ndarray, kernel: np.ndarray, pad: int = 1,
                         pool: int = 4, pool_stride: int = 2, pool_pad: int = 1) -> np.ndarray:
    """One-channel convolution (stride 1, zero padding ``pad``), ReLU and max pool.

    ``images`` is (B, C, H, W) and ``kernel`` (C, k, k); returns (B, H'' * W'').
    """
    conv = conv2d(images, kernel[None], stride=1, pad=pad)
    act = np.maximum(conv, 0.0)
    pooled = max_pool2d(act, pool, pool_stride, pool_pad)
    return pooled.reshape(images.shape[0], -1)


def averaging_kernel(channels: int, side: int = 3) -> np.ndarray:
    """A ``side`` x ``side`` kernel that averages over all channels."""
    return np.full((channels, side, side), 1.0 / (channels * side * side))


def conv_maps(batch: pd.Series, c: pd.Series, h: pd.Series, w: pd.Series,
              kernel: Callable[[int], np.ndarray]) -> pd.Series:
    """The flattened conv-ReLU-pool map of each image of a batch.

    Images of one shape are worked on together, ``PIXELS_TOGETHER`` values at a time.
    """
    maps = pd.Series([None] * len(batch), dtype=object)
    shapes = pd.DataFrame({"c": c, "h": h, "w": w}).reset_index(drop=True)
    for shape, same in shapes.groupby(["c", "h", "w"]).indices.items():
        together = max(1, PIXELS_TOGETHER // int(np.prod(shape)))
        for at in range(0, len(same), together):
            rows = same[at:at + together]
            images = np.stack([batch.iloc[i] for i in rows]).reshape(-1, *shape)
            for i, found in zip(rows, conv_relu_pool_batch(images, kernel(shape[0]))):
                maps.iloc[i] = found
    return maps


def conv_features(chw: Column, channels: Column, height: Column, width: Column,
                  kernel: Callable[[int], np.ndarray] = averaging_kernel) -> Column:
    """Flattened conv-ReLU-pool map of every image, whatever its shape.

    ``kernel`` gives the weights for a number of channels.  An image too small to pool has an empty map.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(batch: pd.Series, c: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        return conv_maps(batch, c, h, w, kernel)

    return features(chw, channels, height, width)


def mean_value(values: Column) -> Column:
    """Mean of an array's elements, in double."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return total / F.size(values)
