"""Feature encoders and scalers.

Each has a fit step that reduces the table to a few numbers or a small
dictionary and an apply step that is a projection or a join.  Whole-table
statistics enter the projection as one scalar subquery, which Spark computes
once and hands to every task as a constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.ranks import ranked
from kiln.operators.stats import exact_medians


def _stats_struct(df: DataFrame, exprs: Mapping[str, Column]) -> Column:
    """A scalar subquery returning one struct of whole-table aggregates."""
    return df.agg(F.struct(*[e.alias(k) for k, e in exprs.items()]).alias("s")).scalar()


def minmax_scale(df: DataFrame, cols: Sequence[str], over: DataFrame | None = None) -> DataFrame:
    """(x - min) / (max - min) per column, min and max taken over ``over``
    (default: ``df``); a constant column gives 0 and nulls stay null."""
    basis = df if over is None else over
    exprs = {}
    for c in cols:
        exprs[f"{c}__min"] = F.min(F.col(c).cast("double"))
        exprs[f"{c}__max"] = F.max(F.col(c).cast("double"))
    s = _stats_struct(basis, exprs)
    out = []
    for name in df.columns:
        if name in cols:
            lo, hi = s[f"{name}__min"], s[f"{name}__max"]
            x = F.col(name).cast("double")
            out.append(F.when(x.isNull(), F.lit(None).cast("double"))
                        .when(hi == lo, F.lit(0.0))
                        .otherwise((x - lo) / (hi - lo)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def standardize(df: DataFrame, cols: Mapping[str, str] | Sequence[str],
                over: DataFrame | None = None) -> DataFrame:
    """Add or replace ``(x - mean) / sd`` columns with the population standard
    deviation over ``over`` (default ``df``); a constant column gives 0.

    ``cols`` maps source column to output name, or lists columns to replace.
    """
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    basis = df if over is None else over
    exprs = {}
    for c in mapping:
        exprs[f"{c}__mean"] = F.avg(F.col(c).cast("double"))
        exprs[f"{c}__sd"] = F.stddev_pop(F.col(c).cast("double"))
    s = _stats_struct(basis, exprs)
    scaled = {}
    for c, out in mapping.items():
        x = F.col(c).cast("double")
        sd = s[f"{c}__sd"]
        scaled[out] = F.when(sd == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise(
            (x - s[f"{c}__mean"]) / sd)
    return df.withColumns(scaled)


def impute(df: DataFrame, cols: Sequence[str], how: str = "mean",
           over: DataFrame | None = None, as_double: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with the column mean or exact median of ``over`` (default ``df``).

    Columns in ``as_double`` (default: all of ``cols``) become double so a
    fractional fill is never truncated; other columns keep their type, which
    only suits fills that are whole numbers.
    """
    basis = df if over is None else over
    if how == "mean":
        s = _stats_struct(basis, {c: F.avg(F.col(c).cast("double")) for c in cols})
    elif how == "median":
        s = {c: F.lit(m).cast("double") for c, m in exact_medians(basis, cols).items()}
    else:
        raise ValueError("how must be 'mean' or 'median'")
    widen = set(cols if as_double is None else as_double)
    filled = {}
    for c in cols:
        x = F.col(c).cast("double")
        v = F.coalesce(x, s[c])
        filled[c] = v if c in widen else v.cast(df.schema[c].dataType)
    return df.withColumns(filled)


def code_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, code, value)``: each column's distinct non-null values in
    code-point order, numbered from 0.  The table has one row per distinct
    value, so its size follows the categories, not the rows."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value").where(F.col("value").isNotNull()).distinct()
    # Binary collation compares UTF-8 bytes, which orders like code points.
    return ranked(long, "column", ["value"]).select("column", F.col("at").cast("int").alias("code"), "value")


def apply_codes(df: DataFrame, dictionary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its code from ``dictionary`` (null when unseen)."""
    out = df
    for c in cols:
        d = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}"))
        out = out.join(d, F.col(c).cast("string") == F.col(f"__v_{c}"), "left")
    return out.select(*[F.col(f"__c_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def one_hot_dummies(df: DataFrame, col: str, levels: Sequence[str], drop_first: bool = True,
                    prefix: str | None = None) -> DataFrame:
    """Replace ``col`` by boolean ``<col>_<level>`` columns in level order.

    The first level is dropped when ``drop_first``; a null or unseen value
    gives all false.  Levels are given so the output schema is fixed.
    """
    levels = sorted(levels)
    kept = levels[1:] if drop_first else levels
    prefix = prefix or col
    dummies = [F.coalesce(F.col(col) == F.lit(v), F.lit(False)).alias(f"{prefix}_{v}") for v in kept]
    out = []
    for name in df.columns:
        if name == col:
            out.extend(dummies)
        else:
            out.append(F.col(name))
    return df.select(*out)


def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Each column's distinct non-null values in code-point order, found in one
    pass, for one-hot encoding: there is an output column for every value."""
    rows = df.select(*[F.col(c).cast("string") for c in cols]).unpivot(
        [], list(cols), "column", "value").where("value IS NOT NULL").distinct().collect()
    return {c: sorted(r["value"] for r in rows if r["column"] == c) for c in cols}


def principal_axes(df: DataFrame, cols: Sequence[str], k: int):
    """Top-k eigenvectors of the population covariance of ``cols``.

    One aggregation pass yields the d x d covariance matrix, the only state
    that reaches the driver; its eigen-decomposition is a d x d problem.
    Each vector has unit length and its entry of largest absolute value is
    positive (the first such entry on a tie), so the axes are reproducible.
    """
    import numpy as np

    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = df.agg(*[F.covar_pop(F.col(cols[i]), F.col(cols[j])).alias(f"c{i}_{j}")
                   for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = 0.0 if v is None else v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")[:k]
    axes = []
    for idx in order:
        v = vectors[:, idx]
        lead = int(np.argmax(np.abs(v)))
        axes.append(v if v[lead] > 0 else -v)
    return [float(values[i]) for i in order], axes


def pca_project(df: DataFrame, cols: Sequence[str], k: int = 2, keep: Sequence[str] = (),
                names: Sequence[str] | None = None) -> DataFrame:
    """Standardize ``cols`` (population sd, constant gives 0) and project each
    row on the top-k principal axes; returns ``keep`` plus the k scores."""
    names = list(names or [f"pc{i + 1}" for i in range(k)])
    z = standardize(df.select(*keep, *cols), list(cols))
    _, axes = principal_axes(z, cols, k)
    scores = []
    for name, axis in zip(names, axes):
        expr = F.lit(0.0)
        for c, w in zip(cols, axis):
            expr = expr + F.col(c) * F.lit(float(w))
        scores.append(expr.alias(name))
    return z.select(*keep, *scores)
