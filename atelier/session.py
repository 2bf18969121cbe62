"""Session-level helpers: the shared work folder, UTC timestamps and scalars.

Jobs that write tables put them under a fresh folder inside the cluster's shared
checkpoint location (``spark.checkpoint.dir``), so that every executor and a
restarted driver can read them back.  A local session without that setting gets
a private folder; a cluster session without it is refused, because a folder on
one machine is not visible to the others.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UTC = _dt.timezone.utc


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="atelier-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(path: str):
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hpath, fs = _hadoop_path(path)
    return bool(fs.exists(hpath))


def is_file(path: str) -> bool:
    hpath, fs = _hadoop_path(path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(path: str) -> list[str]:
    """Names of the files and folders directly below a folder."""
    hpath, fs = _hadoop_path(path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_text(path: str) -> str:
    """A small text file, on whatever file system the path names."""
    hpath, fs = _hadoop_path(path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(path: str, text: str) -> None:
    """Write a small text file that must not exist yet."""
    hpath, fs = _hadoop_path(path)
    stream = fs.create(hpath, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def move_file(source: str, target: str) -> bool:
    """Rename a file unless the target exists; tells whether it was renamed."""
    hsource, fs = _hadoop_path(source)
    htarget, _ = _hadoop_path(target)
    return not fs.exists(htarget) and bool(fs.rename(hsource, htarget))


def file_marks(path: str) -> list[str]:
    """Name, size and change time of every file at or below a path, in order."""
    hpath, fs = _hadoop_path(path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


_scopes = threading.local()


@contextlib.contextmanager
def scratch_scope():
    """Remove, on leaving, the staging folders that ``stage`` made inside the scope.

    Jobs whose results are written to their own output locations run inside a
    scope, so their intermediate tables do not pile up in the checkpoint folder.
    Only folders this process created in the same scope are removed; a job that
    fails leaves them for inspection.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield made
    except BaseException:
        stack.pop()
        raise
    stack.pop()
    for path in made:
        delete_own_folder(path)


def delete_own_folder(path: str) -> None:
    """Delete a folder this library created under the checkpoint root (and nothing else)."""
    root = checkpoint_root(SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()).rstrip("/")
    if not path.startswith(root + "/"):
        raise ValueError(f"refusing to delete a folder outside the checkpoint root: {path}")
    hpath, fs = _hadoop_path(path)
    fs.delete(hpath, True)


def stage_with_path(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``stage``, with the folder written, for callers that drop it once it is replaced."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored_bytes(path: str) -> int:
    """Bytes a written table occupies on its file system."""
    hpath, fs = _hadoop_path(path)
    return int(fs.getContentSummary(hpath).getLength())


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder; read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once (an
    unpersisted reliable checkpoint recomputes it to write), stores it columnar,
    and survives the loss of any executor.  Inside a ``scratch_scope`` the folder
    is removed when the scope ends.
    """
    return stage_with_path(df, name)[0]


# Largest set broadcast to every task: at most 2M rows, and for a staged set at most
# 16 MB of Parquet (a few times that in memory).  Unstaged sets must be narrow
# (a column or two of ids), where 2M rows is tens of megabytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, materialize: bool = True
) -> tuple[DataFrame, bool]:
    """Measure a derived set and mark it for broadcast only when it is small.

    A staged set (``materialize``) must be under ``limit`` rows and
    ``BROADCAST_BYTE_LIMIT`` bytes on disk; an unstaged one, which callers keep to
    a few narrow columns, under ``limit`` rows.  Above the bounds the plan falls
    back to a shuffled join, so what is broadcast always has a checked size.
    Staging keeps a costly plan from being computed again by the join; a cheap one
    (a filtered scan) is simply recomputed.
    """
    if materialize:
        checked, path = stage_with_path(df, "broadcast_candidate")
        small = stored_bytes(path) <= BROADCAST_BYTE_LIMIT and checked.count() <= limit
    else:
        checked = df
        small = checked.count() <= limit
    return (F.broadcast(checked) if small else checked), small


def utc_micros(value: str | _dt.datetime) -> int:
    """Microseconds since the epoch for a UTC wall-clock time such as '2027-01-01 00:00:00'."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_UTC)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_text(micros: int) -> str:
    stamp = _dt.datetime(1970, 1, 1, tzinfo=_UTC) + _dt.timedelta(microseconds=micros)
    return stamp.strftime("%Y-%m-%d %H:%M:%S.%f")


def ts_lit(value: str | int | _dt.datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    micros = value if isinstance(value, int) else utc_micros(value)
    return F.timestamp_micros(F.lit(micros))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a bounded driver read)."""
    row = df.first()
    return None if row is None else row[0]


def max_micros(df: DataFrame, column: str) -> int | None:
    """The largest value of a timestamp column as epoch microseconds, or None when empty."""
    return scalar(df.agg(F.max(F.unix_micros(F.col(column)))))


def max_long(df: DataFrame, column: str, default: int = 0) -> int:
    value = scalar(df.agg(F.max(F.col(column))))
    return default if value is None else int(value)
