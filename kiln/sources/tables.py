"""Scans of the raw Parquet tables and CSV files, and the matching sinks."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.schemas import DECLARED


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; tables with a declared schema use it."""
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """Path a file stream reads for a table: a pattern matching exactly the
    table's file or folder, so a single Parquet file can be a stream source."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream with a fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog of files
    is taken in steps instead of one batch holding all of it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null")) -> DataFrame:
    """Read a headed CSV file or folder the way a data-frame library would.

    Cells equal to one of ``null_tokens`` become null before typing, so a
    stray ``NA`` never turns a number column into text.  With a schema the
    text is cast column by column; without one every column stays text.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    cols = []
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    cleaned = raw.select(*cols)
    if schema is None:
        return cleaned
    return cleaned.select(*[
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields
    ])


#: What an unquoted empty cell reads as.  Escaping keeps text from ever looking like it.
_NULL_CELL = "\\N"


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed CSV folder (one file per partition, no row index) that loses nothing.

    A null is an empty cell and an empty text is ``""``.  In texts, backslashes and
    line breaks are written as ``\\\\``, ``\\n`` and ``\\r``, so that every row is one line
    and large files can be read in parts.  :func:`read_csv` turns them back.
    """
    cells = []
    for field in df.schema.fields:
        cell = F.col(f"`{field.name}`").cast("string")
        for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            cell = F.replace(cell, F.lit(plain), F.lit(escaped))
        cells.append(cell.alias(field.name))
    # A line that is one empty cell would be skipped as blank.
    null = _NULL_CELL if len(cells) == 1 else ""
    (df.select(*cells).write.mode(mode).option("header", True).option("escape", '"').option("nullValue", null)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`sink_csv` as columns of the declared types.

    A cell that isn't of its column's type, or a row with other columns, is an error.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("enforceSchema", False).option("escape", '"')
           .option("nullValue", _NULL_CELL).option("mode", "FAILFAST").csv(path))
    cells = []
    for field in schema.fields:
        cell = F.col(f"`{field.name}`")
        # Every backslash of the text is a pair, so what lies between pairs holds line breaks only.
        parts = F.transform(F.split(cell, r"\\\\", -1), lambda p: F.replace(
            F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        whole = F.when(F.contains(cell, F.lit("\\")), F.array_join(parts, "\\")).otherwise(cell)
        cells.append(whole.cast(field.dataType).alias(field.name))
    return raw.select(*cells)


def newest_version(spark: SparkSession, folder: str, name: str = "version") -> int | None:
    """The highest ``n`` of the tables ``<folder>/<name>=<n>``, or None without any."""
    try:
        files = spark.read.schema(f"{name} long").parquet(folder).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return max((int(n) for f in files for n in re.findall(rf"/{name}=(\d+)/", f)), default=None)
