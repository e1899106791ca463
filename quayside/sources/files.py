"""Reading sources and writing sinks as declared in dataflow documents.

A source is ``{name, path, format}`` with format ``json`` or ``csv`` in any case, and
optionally ``schema`` (column names and types, as in SQL); a
sink is ``{name, input, paths, format, saveMode}`` with save mode ``overwrite`` or
``append`` in any case, and optionally ``options`` of Spark's writer, for example
``EXACT_TIMES``. Sinks write gzip files, which Spark reads like plain ones; the option
``compression`` chooses otherwise. Every sink is checked before anything is written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.rules import variant_text
from quayside.session import stored
from quayside.sources.landing import csv_table, json_table, read_text_lines

log = logging.getLogger(__name__)

FORMATS = ("json", "csv")
SAVE_MODES = ("overwrite", "append")
#: Writer options that keep microseconds; without them JSON and CSV files hold milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: JSON and CSV repeat names and messages in every row, so plain files are several times as large.
#: A gzip file is read by one task, so rows are spread over files that tasks can share.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": "50000"}


def read_source(spark: SparkSession, source: Mapping, root: str | None = None, fields: Iterable[str] = ()) -> DataFrame:
    """Read a declared source folder into records with every field that its files hold.

    JSON Lines keep malformed lines as records with all fields NULL; CSV files match
    fields to their own header. ``fields`` are columns to have in any case. The files are
    read once, here; the records are stored for everything that uses them.
    """
    fmt = str(source["format"]).lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported source format {source['format']!r}; supported: json, csv")
    path, schema = resolve(source["path"], root), source.get("schema")
    if fmt == "csv":
        return stored(csv_table(read_text_lines(spark, path, root), schema, fields).drop("file_path", "line_no"), "source")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    records = json_table(lines.withColumnRenamed("value", "line"), schema, fields)
    return stored(records, "source") if schema else records


def resolve(path: str, root: str | None) -> str:
    """A document path, taken relative to ``root`` unless it is absolute."""
    if root is None or path.startswith("/") or "://" in path:
        return path
    return f"{root.rstrip('/')}/{path}"


def check_sink(sink: Mapping) -> None:
    """Raise ValueError for an unknown format or save mode."""
    if str(sink["format"]).lower() not in FORMATS:
        raise ValueError(f"unsupported sink format {sink['format']!r}; supported: json, csv")
    if str(sink["saveMode"]).lower() not in SAVE_MODES:
        raise ValueError(f"unsupported saveMode {sink['saveMode']!r}; supported: overwrite, append")


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (struct, array, map) as compact JSON text, since CSV holds only scalars.
    A JSON value is written as its text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.VariantType):
            c = variant_text(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def write_frame(df: DataFrame, path: str, fmt: str, mode: str, options: Mapping[str, str] | None = None) -> int:
    """Write ``df`` to one folder and return the number of rows written, counted
    during the write itself."""
    fmt, mode = fmt.lower(), mode.lower()
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).options(**COMPRESSED | dict(options or {}))
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported sink format {fmt!r}")
    return int(obs.get.get("rows", 0))


def write_sink(df: DataFrame, sink: Mapping, root: str | None = None, attempts: int = 1) -> dict[str, int]:
    """Write ``df`` to every path of ``sink`` in turn; return rows written per path.

    With several paths the input is persisted once and released afterwards, so it is
    computed once for all of them. An empty path list writes nothing. A write that fails is
    tried again, up to ``attempts`` times in all; paths already written are left alone, so
    appended rows aren't doubled.
    """
    check_sink(sink)
    fmt, mode = str(sink["format"]).lower(), str(sink["saveMode"]).lower()
    paths: Sequence[str] = list(sink["paths"])
    if not paths:
        return {}
    out = csv_ready(df) if fmt == "csv" else df
    persisted = len(paths) > 1
    if persisted:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    written: dict[str, int] = {}
    try:
        for path in paths:
            for attempt in range(1, attempts + 1):
                try:
                    rows = write_frame(out, resolve(path, root), fmt, mode, sink.get("options"))
                    break
                except Exception:
                    if attempt == attempts:
                        raise
                    log.warning("sink %s: attempt %d on %s failed; trying again", sink.get("name"), attempt, path, exc_info=True)
            log.info("sink %s wrote %d rows to %s as %s (%s)", sink.get("name"), rows, path, fmt, mode)
            written[path] = rows
    finally:
        if persisted:
            out.unpersist()
    return written


def source_stats(df: DataFrame) -> tuple[int, int]:
    """Row and column count of a source, as logged on every read."""
    return df.count(), len(df.columns)
