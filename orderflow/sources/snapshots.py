"""All-or-nothing table versions on plain Parquet.

A table is a folder of versions ``v=00000001``, ``v=00000002``, ...  A load
writes a *new* version folder (never the folder it reads from, which would
destroy the input) and the output committer writes ``_SUCCESS`` only when
every task has committed.  Readers take the newest version that has
``_SUCCESS``, so a load that fails midway is invisible and the previous
version stays the current one.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="
#: Version folders that this process has published.
_published: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()


def set_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p).close()


def drop_mark(spark: SparkSession, path: str) -> None:
    """Delete a file that :func:`set_mark` created."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def all_versions(spark: SparkSession, root: str) -> list[int]:
    """Every version folder under ``root``, complete or not, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()[len(VERSION_PREFIX):]) for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def publish(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next complete version of the table at ``root``.

    Fails (and publishes nothing) if that version folder already exists.
    Returns the version number written.
    """
    spark = df.sparkSession
    if version is None:
        version = max(all_versions(spark, root), default=0) + 1
    df.write.mode("errorifexists").parquet(version_path(root, version))
    _published.add(version_path(root, version))
    return version


def drop_superseded(spark: SparkSession, root: str) -> int:
    """Delete the versions that this process published and that a newer complete one replaces.

    Versions of other runs stay.  Call it when nothing reads the older versions any more.
    """
    fs, _ = _fs(spark, root)
    old = [p for p in (version_path(root, v) for v in complete_versions(spark, root)[:-1]) if p in _published]
    for path in old:
        fs.delete(_fs(spark, path)[1], True)
        _published.discard(path)
    return len(old)


def publish_many(df: DataFrame, root: str, version_col: str, versions: list[int]) -> None:
    """Write several versions of the table at ``root`` in one job.

    ``version_col`` holds each row's version number; the rows of version ``v``
    land in ``version_path(root, v)`` without that column.  The job's commit
    makes every folder appear at once, still without a completion marker;
    the markers are then written in ascending order, so readers see the
    versions become complete one by one, oldest first, exactly as if they had
    been published one after another.  A version with no rows still gets its
    (empty) folder and marker.
    """
    spark = df.sparkSession
    tag = VERSION_PREFIX.rstrip("=")
    if tag in df.columns and tag != version_col:
        raise ValueError(f"column {tag!r} would clash with the version folders")
    data = [c for c in df.columns if c != version_col]
    (df.select(*data, F.format_string("%08d", F.col(version_col)).alias(tag))
       .write.mode("append").partitionBy(tag).parquet(root))
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, root)
    for v in sorted(versions):
        folder = jvm.org.apache.hadoop.fs.Path(p, f"{tag}={v:08d}")
        fs.mkdirs(folder)
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False).close()


def read_latest(spark: SparkSession, root: str, schema: StructType,
                initial: str | None = None) -> DataFrame:
    """Newest complete version at ``root``; ``initial`` (a plain Parquet path) if none."""
    versions = complete_versions(spark, root)
    if versions:
        return spark.read.schema(schema).parquet(version_path(root, versions[-1]))
    if initial is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.schema(schema).parquet(initial)


def init_table(spark: SparkSession, root: str, schema: StructType, replace: bool = False) -> int | None:
    """Create the table at ``root`` as an empty complete version.

    With ``replace=False`` nothing happens when a complete version exists;
    with ``replace=True`` an empty version is published on top, which resets
    what readers see without deleting older versions.  Returns the version
    written, or None.
    """
    if not replace and complete_versions(spark, root):
        return None
    return publish(spark.createDataFrame([], schema), root)
