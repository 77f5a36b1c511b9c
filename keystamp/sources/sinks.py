"""Writers for the tables and folders that jobs produce.

A table is a folder of numbered versions, ``<path>/_v000001``, ... .  Every
write adds the next version and never removes or rewrites an earlier one;
readers take the newest complete version, so running a job again on the same
input replaces what the table holds instead of adding to it.  Each writer
returns the version it wrote, read back, so callers see exactly what was
stored.  Version folders start with ``_``, which Spark's readers skip, so
reading ``<path>`` directly fails instead of mixing versions: use
:func:`read_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "_v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(name[len(_PREFIX):]), done))
    return sorted(out)


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``."""
    done = [v for v, ok in _versions(spark, path) if ok]
    return f"{path}/{_PREFIX}{done[-1]:06d}" if done else None


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    version = latest_version_path(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def _next_version(spark: SparkSession, path: str) -> str:
    versions = _versions(spark, path)
    return f"{path}/{_PREFIX}{(versions[-1][0] + 1) if versions else 1:06d}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` as the next version of the table at ``path`` and read it back."""
    version = _next_version(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def write_sorted_table(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Add ``df`` in ascending ``order`` as the next version of the table.

    A range-partitioned global sort: file ``part-i`` holds rows that all
    precede those of ``part-(i+1)``, and rows inside a file are in order.
    """
    version = _next_version(df.sparkSession, path)
    df.orderBy(*order).write.mode("errorifexists").parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def write_json_lines(df: DataFrame, text_col: str, path: str) -> str:
    """Add a version of one JSON text per line under ``path``; returns its folder."""
    version = _next_version(df.sparkSession, path)
    df.select(text_col).write.mode("errorifexists").text(version)
    return version
