"""Layer storage: all-or-nothing Parquet writes, replacements in one step, and reads of stored layers.

A layer is written to a hidden staging folder next to its target and then
moved into place with one rename, so a job stopped midway leaves nothing behind
under the target name.  Replacing a layer adds a numbered version inside its
folder, again with one rename: readers find the old table or the new one, never
none.  Earlier versions stay until someone deletes them on purpose.  Completed
layers carry Spark's ``_SUCCESS`` marker, which a restart uses to skip them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _sibling(path: str, role: str) -> str:
    """A fresh hidden folder next to ``path``; Spark's file listing skips names starting with '_'."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{role}-{uuid.uuid4().hex[:8]}-{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished layer."""
    fs, hpath, jvm = filesystem(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


#: Versions follow the layer's first table; Spark's own file listing skips their names.
VERSION = "_version-"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the later versions of a layer, oldest first."""
    fs, hpath, _ = filesystem(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(name for name in names if name.startswith(VERSION))


def write_layer(df: DataFrame, path: str, files: int | None = None, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Store ``df`` as the layer at ``path``, as a new version if there is one already.

    ``files`` compacts the output to that many files (a shuffle); by default
    every task writes its own file in parallel.
    """
    spark = df.sparkSession
    out = df.repartition(files) if files else df
    staging = _sibling(path, "staging")
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    target = path.rstrip("/")
    if path_exists(spark, path):
        earlier = _versions(spark, path)
        target += f"/{VERSION}{int(earlier[-1].removeprefix(VERSION)) + 1 if earlier else 2:08d}"
    fs, staged, jvm = filesystem(spark, staging)
    if not fs.rename(staged, jvm.org.apache.hadoop.fs.Path(target)):
        raise IOError(f"could not publish the layer: {target}")
    return path


def write_compacted(df: DataFrame, path: str, files: int = 1) -> str:
    """Store a layer as ``files`` Parquet files (opt-in; one file means one writing task)."""
    return write_layer(df, path, files=files)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan the latest version of a stored layer."""
    return spark.read.parquet("/".join([path.rstrip("/"), *_versions(spark, path)[-1:]]))


def list_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Data files directly below ``path``: name -> (length, modification time)."""
    fs, hpath, _ = filesystem(spark, path)
    if not fs.exists(hpath):
        return {}
    return {s.getPath().getName(): (int(s.getLen()), int(s.getModificationTime()))
            for s in fs.listStatus(hpath) if s.isFile() and not s.getPath().getName().startswith(("_", "."))}


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly below ``path``."""
    fs, hpath, _ = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def remove_layer(spark: SparkSession, path: str) -> None:
    """Delete a layer this process wrote and no longer needs."""
    fs, hpath, _ = filesystem(spark, path)
    fs.delete(hpath, True)
