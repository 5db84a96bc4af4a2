"""Incremental loads with Structured Streaming.

The target tables are the state, so no state store or watermark is needed. Each
run drains everything that waits as one micro-batch, so the order of files does not matter. Every
load has a number; it is applied, in arrival order, to the target that the load before it left:

* load ``n`` writes target version ``n``, its rejects, counts and outbox go to ``load=n`` folders, and its
  ledger is published last. Only the ledger makes a load count: one that was stopped before is
  done again from the same version, and a micro-batch that is in the ledger is not applied twice;
* messages that were not consumed are kept in an index with the file each lies in. Every run first
  looks there for mail that can be loaded by now, because its sender has been listed since, and reads only
  those files; so it needs no new file for that, and changes nothing if there is no such mail.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.plans.feed_load import DEFAULT_RUN_TS
from claimflow.plans.header_log import MailboxRun
from claimflow.session import ensure_importable, written
from claimflow.sinks import snapshots
from claimflow.sources.headers import mail_log_headers
from claimflow.operators.audit import load_report, loadable_messages, published_ledger
from claimflow.sources.mime import decoded_messages, parse_headers, spool_columns
from claimflow.sources.tables import INBOX_SCHEMA, MAIL_LOG_SCHEMA
from claimflow.sources.workbook import workbook_rows_from_raw
from claimflow.specs import FEEDS


class IncrementalTargets:
    """Versioned targets and the tables of every load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def target_root(self, feed: str) -> str:
        return f"{self.root}/{feed}/target"

    def published(self) -> int:
        """Number of the newest load whose ledger is written; 0 before the first."""
        return max(snapshots.finished_parts(self.spark, f"{self.root}/ledger", "load"), default=0)

    def current(self, feed: str) -> DataFrame:
        done = self.published()
        return snapshots.target_read(self.spark, self.target_root(feed), done) if done else self.initial[feed]

    def load_table(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/load={number}"

    def table(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not snapshots.exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).filter(F.col("load") <= self.published())

    def applied(self, batch_id: int) -> bool:
        """Whether a micro-batch is in the ledger already."""
        done = self.table("batches")
        return done is not None and not done.filter(F.col("batch_id") == batch_id).isEmpty()

    def ledger(self) -> DataFrame | None:
        """Newest ledger rows per message across all loads."""
        led = self.table("ledger")
        if led is None:
            return None
        newest = F.max("load").over(Window.partitionBy("message_id"))
        return led.withColumn("_newest", newest).filter(F.col("load") == F.col("_newest")).drop("_newest")


def apply_load(
    targets: IncrementalTargets,
    run: MailboxRun,
    batch_id: int | None,
    specs=tuple(FEEDS.values()),
    files: DataFrame | None = None,
    on_target_committed: Callable[[int, str], None] | None = None,
) -> None:
    """Commit one load: targets first, then rejects, counts, outbox and waiting mail, the ledger last.

    ``batch_id``: the micro-batch that it applies, if any; ``files``: message_id and the file it lies in.
    """
    base = targets.published()
    number = base + 1
    for spec in specs:
        run.load(spec).commit(targets.target_root(spec.name), number, base or None)
        if on_target_committed is not None:
            on_target_committed(number, spec.name)
    rejects, counts = run.rejects(specs), run.counts(specs)
    snapshots.table_overwrite(rejects, targets.load_table("rejects", number))
    snapshots.table_overwrite(counts, targets.load_table("counts", number))
    ledger = published_ledger(run.ledger, specs)
    outbox = load_report(ledger, run.messages, run.allowlist, counts, rejects)
    snapshots.table_overwrite(outbox, targets.load_table("outbox", number))
    if files is not None:
        waiting = ledger.filter("status = 'refused'").select("message_id").distinct()
        snapshots.table_overwrite(run.messages.join(waiting, "message_id").join(files, "message_id"), targets.load_table("waiting", number))
    batch = targets.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    snapshots.table_overwrite(batch, targets.load_table("batches", number))
    snapshots.table_overwrite(ledger, targets.load_table("ledger", number))


def stream_parquet(spark: SparkSession, reader, path: str) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file.

    A single file is streamed as its folder filtered to that file name, since a file
    stream source lists folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run_stream(source: DataFrame, process, checkpoint: str, name: str):
    query = (
        source.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(process)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def incremental_ingest(
    spark: SparkSession,
    inbox_path: str,
    allowlist: DataFrame,
    stored: dict[str, DataFrame],
    out_root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    on_target_committed: Callable[[int, str], None] | None = None,
) -> IncrementalTargets:
    """Drain the raw mailbox at ``inbox_path`` (Parquet files of message_id, arrival_seq,
    content), load what arrived and stop. Later calls with the same ``out_root`` take only
    new files, plus the messages still pending in the ledger.
    """
    ensure_importable(spark)
    targets = IncrementalTargets(spark, out_root, stored)
    source = stream_parquet(spark, spark.readStream.schema(INBOX_SCHEMA), inbox_path)
    load = _mailbox_loads(spark, targets, allowlist, run_ts, on_target_committed)
    _load_waiting(targets, allowlist, lambda files: _with_file(spark.read.schema(INBOX_SCHEMA).parquet(*files)), load)
    _run_stream(_with_file(source), load, f"{targets.root}/_checkpoint", "incremental_ingest")
    return targets


def _with_file(mail: DataFrame) -> DataFrame:
    return mail.select("message_id", "arrival_seq", "content", F.col("_metadata.file_path").alias("file"))


def _mailbox_loads(spark, targets, allowlist, run_ts, on_target_committed=None):
    """Loads raw mail (message_id, arrival_seq, content, file) of a micro-batch, or of none."""

    def load(raw: DataFrame, batch_id: int | None) -> None:
        if batch_id is not None and targets.applied(batch_id):
            return
        raw = raw.checkpoint(eager=True)
        messages = decoded_messages(parse_headers(raw.drop("file"))).checkpoint(eager=True)
        wanted = loadable_messages(messages, allowlist)
        sheets = workbook_rows_from_raw(raw.drop("file").join(wanted, "message_id", "left_semi")).checkpoint(eager=True)
        run = MailboxRun(
            spark,
            messages=messages,
            sheets=sheets,
            allowlist=allowlist,
            stored={f: targets.current(f) for f in FEEDS},
            run_ts=run_ts,
            name="ingest",
        )
        apply_load(targets, run, batch_id, files=raw.select("message_id", "file"), on_target_committed=on_target_committed)

    return load


def _load_waiting(targets: IncrementalTargets, allowlist: DataFrame, read: Callable[[list[str]], DataFrame], load) -> None:
    """Load the mail of earlier runs whose sender has been listed since, if there is any."""
    waiting = targets.table("waiting")
    if waiting is None:
        return
    refused = targets.ledger().filter("status = 'refused'").select("message_id").distinct()
    waiting = waiting.join(refused, "message_id", "left_semi").drop("load").dropDuplicates(["message_id"])
    found = waiting.join(loadable_messages(waiting.drop("file"), allowlist), "message_id", "left_semi").select("message_id", "file").checkpoint()
    files = [r.file for r in found.select("file").distinct().collect()]
    if files:
        load(read(files).join(found.select("message_id"), "message_id", "left_semi"), None)


# Columns of Spark's binary-file source, declared as a stream needs them up front.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def incremental_ingest_spool(
    spark: SparkSession,
    folder: str,
    allowlist: DataFrame,
    stored: dict[str, DataFrame],
    out_root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    pattern: str = "*.eml",
) -> IncrementalTargets:
    """Drain a spool folder of raw ``.eml`` files as a stream, load what arrived and stop.

    A file's mailbox position is the number its name starts with (see
    :func:`claimflow.sources.mime.mail_scan_files`); the producer must deliver files in
    that order, since a file that lands in a later batch is applied later.
    """
    ensure_importable(spark)
    targets = IncrementalTargets(spark, out_root, stored)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
    load = _mailbox_loads(spark, targets, allowlist, run_ts)
    _load_waiting(targets, allowlist, lambda files: _spooled(spark.read.format("binaryFile").load(files)), load)
    _run_stream(_spooled(reader.load(folder)), load, f"{targets.root}/_checkpoint", "incremental_ingest_spool")
    return targets


def _spooled(mail: DataFrame) -> DataFrame:
    """Spool files as raw mail, each with its path as ``file``."""
    return spool_columns(mail).withColumn("file", F.col("message_id"))


def header_log_stream_load(
    spark: SparkSession,
    mail_log_path: str,
    sheet_rows: DataFrame,
    allowlist: DataFrame,
    stored: dict[str, DataFrame],
    out_root: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    specs=tuple(FEEDS.values()),
    on_target_committed: Callable[[int, str], None] | None = None,
) -> IncrementalTargets:
    """Stream a header log and load each arriving message with its sheet rows.

    A log row whose message was already seen, in this batch or an earlier one, is
    ignored (streaming deduplication on message id). Sheet rows are looked up by message
    id from ``sheet_rows``.
    """
    ensure_importable(spark)
    targets = IncrementalTargets(spark, out_root, stored)
    reader = spark.readStream.schema(MAIL_LOG_SCHEMA)
    # A repeated log row is dropped by the stream's own state store, keyed by message id,
    # so later batches never rescan what was already processed.
    source = stream_parquet(spark, reader, mail_log_path).dropDuplicates(["message_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        if targets.applied(batch_id):
            return
        # Written, so that the batch is not deduplicated and decoded again by every step that looks up sheet rows.
        messages = written(mail_log_headers(batch), "log-messages")
        ids = messages.select("message_id")
        sheets = sheet_rows.join(ids, "message_id", "left_semi")
        run = MailboxRun(
            spark,
            messages=messages,
            sheets=sheets,
            allowlist=allowlist,
            stored={f: targets.current(f) for f in (spec.name for spec in specs)},
            run_ts=run_ts,
            name=f"log-stream-{batch_id}",
        )
        apply_load(targets, run, batch_id, specs=specs, on_target_committed=on_target_committed)

    _run_stream(source, process, f"{targets.root}/_checkpoint", "header_log_stream_load")
    return targets
