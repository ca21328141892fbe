"""Where jobs keep the folders they write.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir``; every executor can reach it, so a
lost executor never takes written data with it.  Only a local session without
that setting gets a private scratch folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: By session: how many threads need that setting just now, and what it was before the first of them.
_DROPPING: Counter[int] = Counter()
_BEFORE: dict[int, str | None] = {}
_LOCK = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by driver and executors, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="kiln-local-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """The folder a job writes to: ``out`` when given, else a fresh one per run."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/kiln-output/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries made in here delete their shuffle files when they end.

    Else these stay until the driver happens to collect garbage, and a job of
    many steps fills the disks with them.  It suits queries that run once, as
    a second run has to shuffle again.
    """
    key = id(spark)
    with _LOCK:
        if not _DROPPING[key]:
            _BEFORE[key] = spark.conf.get(_DROP_SHUFFLES, None)
            spark.conf.set(_DROP_SHUFFLES, "true")
        _DROPPING[key] += 1
    try:
        yield
    finally:
        with _LOCK:
            _DROPPING[key] -= 1
            if not _DROPPING[key]:
                before = _BEFORE.pop(key)
                if before is None:
                    spark.conf.unset(_DROP_SHUFFLES)
                else:
                    spark.conf.set(_DROP_SHUFFLES, before)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and continue from the written table."""
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Iterative fitting re-reads its input many times; reading a written copy
    keeps each pass from replaying the joins and windows that built it, and
    the copy outlives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        query = df.select("*")  # a query of its own, as the setting counts when one is made
    return query.checkpoint(eager=True)
