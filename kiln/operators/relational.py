"""Row and column selection, key filters and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def features_and_label(df: DataFrame, label: str, drop: Sequence[str] = ()) -> tuple[list[str], str]:
    """Feature column names (everything but the label and ``drop``) and the label."""
    skip = {label, *drop}
    return [c for c in df.columns if c not in skip], label


def column_kind(data_type: T.DataType) -> str:
    """'numeric' for integer and floating types, 'text' for strings, else 'other'."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return "other"


def select_by_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns of one kind ('numeric', 'text' or 'other'); booleans are 'other'."""
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == kind]


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of ``cols`` (all columns by default); NaN is a value."""
    return df.where(reduce(Column.__and__, [F.col(f"`{c}`").isNotNull() for c in cols or df.columns]))


def map_values(value: Column | str, mapping: Mapping[str, object]) -> Column:
    """Exact-match recode; values missing from ``mapping`` (and null) become null."""
    c = F.col(value) if isinstance(value, str) else value
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def keep_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str, bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join).

    ``bounded`` states that ``keys`` has a fixed small size (a top-k list, a
    constant list), which lets every task hold a copy instead of shuffling ``df``.
    """
    return df.join(F.broadcast(keys) if bounded else keys, on, "left_semi")


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = (), rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties by ``tiebreak``.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, not as a full sort.
    """
    order = [F.col(by).desc_nulls_last(), *[F.col(t).asc() for t in tiebreak]]
    out = df.orderBy(*order).limit(k)
    if rank_col:
        # The k rows are already one small partition; numbering them is local.
        from pyspark.sql import Window
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order``; ``n = 0`` keeps every row."""
    if n == 0:
        return df
    return df.orderBy(*order).limit(n)


def decode_labels(df: DataFrame, code_col: str, dictionary: DataFrame, key: str, value: str,
                  out_col: str) -> DataFrame:
    """Add ``out_col``, the dictionary value of each row's code (null when unknown)."""
    d = dictionary.select(F.col(key).alias(code_col), F.col(value).alias(out_col))
    return df.join(d, code_col, "left")
