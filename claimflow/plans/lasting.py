"""Batch loads on lasting tables: each run continues from what the runs before it committed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.feed_load import DEFAULT_RUN_TS
from claimflow.plans.header_log import MailboxRun
from claimflow.session import ensure_importable, new_run_dir
from claimflow.sinks import snapshots
from claimflow.sources.headers import mail_log_headers
from claimflow.sources.tables import STORED_TABLE, read_table
from claimflow.specs import FEEDS


def load_waiting_mail(
    spark: SparkSession,
    messages: DataFrame,
    sheets: DataFrame,
    allowlist: DataFrame,
    initial: dict[str, DataFrame],
    root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> MailboxRun | None:
    """Load every message that no earlier run under ``root`` consumed, into the tables kept there.

    The first run starts from ``initial``, each later one from the newest committed versions. The
    run's ledger is written last. Returns None, and changes nothing, if no waiting message can be loaded.
    """
    ledgers = f"{root}/ledger"
    done = 0
    if snapshots.exists(spark, ledgers):
        past = spark.read.parquet(ledgers)
        done = past.agg(F.max("run")).first()[0]
        messages = messages.join(past.filter("consumed").select("message_id").distinct(), "message_id", "left_anti")
    stored = {}
    for name in FEEDS:
        table = f"{root}/{name}/target"
        stored[name] = snapshots.target_read(spark, table, done) if done else initial[name]
    run = MailboxRun(spark, messages, sheets, allowlist, stored, run_ts, name="lasting")
    if run.ledger.filter(F.col("status") == "loaded").isEmpty():
        return None
    for spec in FEEDS.values():
        # A version that a stopped run left behind is written again: only the ledger makes it count.
        run.load(spec).commit(f"{root}/{spec.name}/target", done + 1, base=done or None)
    snapshots.table_overwrite(run.ledger, f"{ledgers}/run={done + 1}")
    return run


def _steps(run: MailboxRun, number: int) -> DataFrame:
    """Rows inserted, updated and skipped per message and feed that the run loaded."""
    out = None
    for spec in FEEDS.values():
        load = run.load(spec)
        did = load.replay.actions.groupBy("message_id").agg(*(F.count_if(F.col("action") == a).alias(a) for a in ("insert", "update", "skip")))
        rows = load.loaded.select("message_id").join(did, "message_id", "left").select(
            F.lit(number).alias("run"), "message_id", F.lit(spec.name).alias("feed"), F.coalesce("insert", F.lit(0)).alias("inserted"),
            F.coalesce("update", F.lit(0)).alias("updated"), F.coalesce("skip", F.lit(0)).alias("skipped"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def refused_then_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs on lasting tables: senders with an address in their name are only listed for the second.

    Their mail is refused first, stays in the mailbox, and is applied after all mail of the first run.
    """
    ensure_importable(spark)
    messages = mail_log_headers(read_table(spark, data_dir, "mail_log")).checkpoint()
    sheets, listed = read_table(spark, data_dir, "sheet_cells"), read_table(spark, data_dir, "allowlist")
    initial = {name: read_table(spark, data_dir, table) for name, table in STORED_TABLE.items()}
    root = new_run_dir(spark, "lasting-tables")
    out = None
    for number, allowed in enumerate([listed.filter(~F.col("sender").contains("@")), listed], start=1):
        run = load_waiting_mail(spark, messages, sheets, allowed, initial, root)
        if run is not None:
            steps = _steps(run, number)
            out = steps if out is None else out.unionByName(steps)
    schema = "run int, message_id string, feed string, inserted long, updated long, skipped long"
    return spark.createDataFrame([], schema) if out is None else out
