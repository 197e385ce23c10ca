"""Table sinks: bounded broadcasts, idempotent keyed appends and CSV export."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a lookup only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned as they are, so the planner falls back to a
    shuffled join instead of shipping an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _exists(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_rows(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """One row per value of ``keys`` that is not yet in the table at ``path``; nulls count as equal."""
    fresh = df.dropDuplicates(keys)
    if not _exists(df, path):
        return fresh
    stored = df.sparkSession.read.parquet(path).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    return fresh.join(stored, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]), "left_anti")


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append only rows whose ``keys`` are not yet in the table at ``path``.

    Rerunning with the same input, or a restart after a partial run, adds nothing twice.
    """
    new_rows(df, path, keys).write.mode("append").parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless the table at ``path`` is complete already, and read it.

    A run that was stopped leaves either a complete table or no visible file, so a job can start again in its folder.
    """
    if not _exists(df, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iso_text(ts: str) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


#: Unquoted mark of a null, so that an empty text stays a text.
CSV_NULL = "\\N"


def export_csv(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Write every row to CSV files with a header in ``path`` and return the rows that the files hold.

    The files are compressed, as exported lines repeat much; ``compression="none"`` writes plain text.

    White space, line breaks, quotes and empty texts stay as they are; timestamps are ISO-8601 UTC text. Only a text
    that equals ``CSV_NULL`` comes back as null. An empty path writes nothing and returns no rows.
    """
    if not path:
        return df.limit(0)
    options = {"header": True, "escape": '"', "nullValue": CSV_NULL, "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    times = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    out = df.withColumns({c: iso_text(c) for c in times})
    out.write.mode("errorifexists").options(**options | {"emptyValue": '""', "compression": compression}).csv(path)
    back = df.sparkSession.read.options(**options, multiLine=True).schema(out.schema).csv(path)
    return back.withColumns({c: F.col(c).cast("timestamp") for c in times})
