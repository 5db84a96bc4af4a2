"""Load one report outside the mailbox loop: one message's sheet into one feed's table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.feed_load import DEFAULT_RUN_TS, FeedLoad
from claimflow.session import ensure_importable, new_run_dir
from claimflow.sinks import snapshots
from claimflow.sources.headers import mail_log_headers
from claimflow.sources.tables import STORED_TABLE, read_table
from claimflow.specs import FEEDS


class ReportNotLoadable(ValueError):
    """The report's workbook did not open or its first sheet is empty."""


def single_report_load(
    spark: SparkSession,
    mail_log: DataFrame,
    sheet_rows: DataFrame,
    stored: DataFrame,
    feed: str,
    message_id: str,
    out_root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Apply one message's sheet to ``stored`` for ``feed`` and return its load counts.

    Sender and mail time come from the header log; the allow-list and subject are not
    checked. The merged table is committed as a new version under ``out_root`` and the
    message's rejects are written beside it. An unreadable workbook or an empty sheet
    raises :class:`ReportNotLoadable` and changes nothing.
    """
    ensure_importable(spark)
    spec = FEEDS[feed]
    msg = mail_log_headers(mail_log.filter(F.col("message_id") == message_id))
    sheets = sheet_rows.filter(F.col("message_id") == message_id)
    state = sheets.agg(
        F.max(F.col("error").isNotNull()).alias("unreadable"), F.count(F.col("row_idx")).alias("rows")
    ).first()
    if state is None or state["unreadable"] or not state["rows"]:
        raise ReportNotLoadable(f"message {message_id} has no readable, non-empty sheet")
    loaded = msg.select("message_id", "arrival_seq", F.col("sender").alias("mail_sender"), "mail_time")
    load = FeedLoad(spec, loaded, sheets, stored, run_ts)
    snapshots.table_overwrite(load.rejects, f"{out_root}/{feed}/rejects")
    load.commit(f"{out_root}/{feed}/target")
    counts = load.counts
    snapshots.table_overwrite(counts, f"{out_root}/{feed}/counts")
    return spark.read.parquet(f"{out_root}/{feed}/counts")


def newest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest readable report of the header log on its own, into the feed its
    subject names (goodwill first when it names both). No row when there is none."""
    log = read_table(spark, data_dir, "mail_log")
    sheets = read_table(spark, data_dir, "sheet_cells")
    h = mail_log_headers(log)
    readable = sheets.groupBy("message_id").agg(
        F.max(F.col("error").isNotNull()).alias("bad"), F.count("row_idx").alias("rows")
    ).filter(~F.col("bad") & (F.col("rows") > 0))
    feed = F.when(F.col("subject").contains(FEEDS["goodwill"].keyword), F.lit("goodwill")).when(
        F.col("subject").contains(FEEDS["total_loss"].keyword), F.lit("total_loss")
    )
    pick = (
        h.withColumn("feed", feed)
        .filter(F.col("feed").isNotNull())
        .join(readable, "message_id", "left_semi")
        .orderBy(F.col("arrival_seq").desc(), F.col("message_id").desc())
        .select("message_id", "feed")
        .first()
    )
    if pick is None:
        return spark.createDataFrame([], "message_id string, feed string, imported long, failed long, merged long")
    return single_report_load(
        spark,
        log,
        sheets,
        read_table(spark, data_dir, STORED_TABLE[pick["feed"]]),
        pick["feed"],
        pick["message_id"],
        new_run_dir(spark, "single-report"),
    )
