"""Streaming jobs over the stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.audit import LEDGER_COLUMNS
from claimflow.session import ensure_importable, new_run_dir
from claimflow.sources.tables import STORED_TABLE, read_table
from claimflow.specs import GOODWILL
from claimflow.streaming.ingest import header_log_stream_load, incremental_ingest


def _stored(spark, data_dir):
    return {name: read_table(spark, data_dir, table) for name, table in STORED_TABLE.items()}


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw mailbox as a stream and return the ledger once everything is in."""
    ensure_importable(spark)
    targets = incremental_ingest(
        spark,
        f"{data_dir.rstrip('/')}/inbox.parquet",
        read_table(spark, data_dir, "allowlist"),
        _stored(spark, data_dir),
        new_run_dir(spark, "incremental-ingest"),
    )
    return targets.ledger().select(*LEDGER_COLUMNS)


def header_log_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the header log into both feeds; return the load counts of every message."""
    ensure_importable(spark)
    targets = header_log_stream_load(
        spark,
        f"{data_dir.rstrip('/')}/mail_log.parquet",
        read_table(spark, data_dir, "sheet_cells"),
        read_table(spark, data_dir, "allowlist"),
        _stored(spark, data_dir),
        new_run_dir(spark, "header-log-stream"),
    )
    return targets.table("counts").select("message_id", "feed", "imported", "failed", "merged")


class StopRequested(RuntimeError):
    """Raised by a drill to stop a load at a chosen point."""


def goodwill_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a goodwill load right after its first target version is written, before the
    ledger, start it again from its checkpoint and return the final table.

    The re-run batch folds from the version before it, so nothing is applied twice.
    """
    ensure_importable(spark)
    out_root = new_run_dir(spark, "restart-drill")
    stopped = {"done": False}

    def stop_once(batch_id: int, feed: str) -> None:
        if not stopped["done"]:
            stopped["done"] = True
            raise StopRequested(f"stopped after committing {feed} for batch {batch_id}")

    args = (
        spark,
        f"{data_dir.rstrip('/')}/mail_log.parquet",
        read_table(spark, data_dir, "sheet_cells"),
        read_table(spark, data_dir, "allowlist"),
        _stored(spark, data_dir),
        out_root,
    )
    try:
        header_log_stream_load(*args, specs=(GOODWILL,), on_target_committed=stop_once)
    except Exception as exc:
        if not stopped["done"]:
            raise
        if "StopRequested" not in str(exc) and not isinstance(exc, StopRequested):
            raise
    targets = header_log_stream_load(*args, specs=(GOODWILL,))
    return targets.current(GOODWILL.name).select(*GOODWILL.target_names).withColumn("_", F.lit(1)).drop("_")
