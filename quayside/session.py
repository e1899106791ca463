"""Run-level helpers: the run instant and the shared scratch folder.

Jobs that write intermediate or demonstration output need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers
here read it from the session and only fall back to a fresh local folder when the
session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def run_instant(now: _dt.datetime | None = None) -> _dt.datetime:
    """The single instant stamped on every row of one run, in UTC.

    It is cut to whole milliseconds so that JSON and CSV sinks, which write
    milliseconds, read back exactly the value that was stamped.
    """
    if now is None:
        now = _dt.datetime.now(_dt.timezone.utc)
    elif now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    now = now.astimezone(_dt.timezone.utc)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def run_date(now: _dt.datetime) -> _dt.date:
    """UTC calendar date of a run instant."""
    return now.astimezone(_dt.timezone.utc).date()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch output.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local, a
    fresh temporary folder is created and registered as the checkpoint folder;
    on a cluster an unset value is an error, since a machine-local folder would
    not be visible to other executors.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get(CHECKPOINT_KEY, None) or context_dir
    if root and not context_dir:
        # Configured for the application but not yet registered with the context.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    path = f"{shared_root(spark)}/quayside-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared root and read back, so that every later use sees the same rows."""
    path = f"{fresh_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    Python workers may not have the package installed; functions used inside
    ``mapInPandas`` and similar are then pickled together with their code.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["quayside"])
