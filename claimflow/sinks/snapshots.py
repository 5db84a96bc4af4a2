"""Versioned tables on any Hadoop file system, of which a commit rewrites only what changed.

Parquet has no MERGE, and a path cannot be overwritten while it is being read. The rows of a table are
therefore spread over buckets by a hash of their key. Each version has a manifest that names the
folder of every bucket: a new one for the buckets that the commit wrote, the old one for all others.
A version counts only once its manifest is complete, so a stopped write leaves the previous version as
the current one and readers never see a partial table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"

# Buckets of a new table. A bucket should fit in one or a few files, so a table of terabytes needs thousands.
BUCKETS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def finished_parts(spark: SparkSession, root: str, name: str, marker: str = SUCCESS) -> list[int]:
    """Numbers ``n`` of the folders ``name=n`` under ``root`` whose write completed, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    folders = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(f"{name}=")]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(folder.getName().removeprefix(f"{name}=")) for folder in folders if fs.exists(path(folder, marker)))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed, ascending."""
    return finished_parts(spark, root, "v", f"manifest/{SUCCESS}")


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def _manifest(spark: SparkSession, root: str, version: int) -> dict:
    return json.loads(spark.read.text(f"{version_path(root, version)}/manifest").first()[0])


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, root: str, version: int) -> list[int]:
    """Buckets of the table at ``root`` in which the keys of ``rows`` lie."""
    manifest = _manifest(rows.sparkSession, root, version)
    return sorted(r[0] for r in rows.select(_bucket(manifest["keys"], manifest["buckets"])).distinct().collect())


def target_commit(
    df: DataFrame, root: str, keys: Sequence[str], version: int | None = None, base: int | None = None, touched: Sequence[int] | None = None, buckets: int = BUCKETS
) -> int:
    """Write ``df`` as a new version of the table at ``root``; return the version.

    Without ``base``, ``df`` is the whole table. With it, ``df`` holds the rows of the ``touched`` buckets only, and all
    other buckets stay as they are in version ``base``. What a stopped write left of a version is not
    used; writing a version again replaces it.
    """
    spark = df.sparkSession
    if version is None:
        done = committed_versions(spark, root)
        version = (done[-1] + 1) if done else 1
    folders = {}
    if base is not None:
        old = _manifest(spark, root, base)
        keys, buckets = old["keys"], old["buckets"]
        folders = {k: folder for k, folder in old["folders"].items() if int(k) not in set(touched or ())}
    attempt = f"{version_path(root, version)}/rows-{uuid.uuid4().hex[:12]}"
    if base is None or touched:
        df.withColumn("_bucket", _bucket(keys, buckets)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(attempt)
        fs, path = _fs(spark, attempt)
        for entry in fs.listStatus(path):
            name = entry.getPath().getName()
            if name.startswith("_bucket="):
                folders[name.removeprefix("_bucket=")] = f"{attempt}/{name}".removeprefix(f"{root.rstrip('/')}/")
    manifest = {"keys": list(keys), "buckets": buckets, "schema": df.schema.jsonValue(), "folders": folders}
    spark.range(1).select(F.lit(json.dumps(manifest)).alias("value")).write.mode("overwrite").text(f"{version_path(root, version)}/manifest")
    return version


def target_read(spark: SparkSession, root: str, version: int | None = None, touched: Sequence[int] | None = None) -> DataFrame:
    """The newest committed version (or the given one) of the table at ``root``, or only its ``touched`` buckets."""
    if version is None:
        done = committed_versions(spark, root)
        if not done:
            raise FileNotFoundError(f"no committed version under {root}")
        version = done[-1]
    manifest = _manifest(spark, root, version)
    schema = T.StructType.fromJson(manifest["schema"])
    folders = [f"{root.rstrip('/')}/{folder}" for k, folder in manifest["folders"].items() if touched is None or int(k) in touched]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def table_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` (staging, rejects, counts, ledger, outbox)."""
    df.write.mode("overwrite").parquet(path)


def staging_overwrite(df: DataFrame, path: str) -> None:
    """Replace the staging table with the accepted rows of the current load."""
    table_overwrite(df, path)


def jdbc_export(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a relational table with ``df`` (truncating where the dialect allows)."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )
