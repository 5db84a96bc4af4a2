"""Session helpers: building a session, shipping the package to workers, work folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Arrow batches handed to Python stages are cut at this size, so a batch of large raw
# messages or workbooks cannot exhaust a worker's memory.
ARROW_BATCH_BYTES = 64 << 20


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "claimflow") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, Arrow on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext.

    Python stages (header decoding, MIME parsing, workbook expansion, the ordered fold)
    import ``claimflow`` on the executors, which may start in another directory.
    """
    work_root(spark)
    sc = spark.sparkContext
    if getattr(sc, "_claimflow_shipped", False):
        return
    fd, path = tempfile.mkstemp(prefix="claimflow-", suffix=".zip")
    os.close(fd)
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    sc._claimflow_shipped = True


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, ledgers and checkpoints.

    It is the session's ``spark.checkpoint.dir``. A local session that names none gets a
    private temporary folder; on a cluster that would not be shared, so it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    own = tempfile.mkdtemp(prefix="claimflow-work-")
    sc.setCheckpointDir(os.path.join(own, "checkpoints"))
    return own


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and stored as Parquet under the work root.

    Unlike a checkpoint, the copy is compressed, later steps read only the columns they use, and Spark
    knows its size, so that it sends a small table to all tasks instead of shuffling the other side of a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
