"""Jobs over a decoded header log and its sheet rows (a mailbox already parsed upstream).

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that write (loads, ledger, outbox) put their
tables under a fresh run folder in the session's work root.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import audit
from claimflow.operators.routing import sender_allowlist, sender_spellings, subject_route
from claimflow.plans.feed_load import DEFAULT_RUN_TS, FeedLoad, loaded_messages
from claimflow.session import ensure_importable, new_run_dir
from claimflow.sinks import snapshots
from claimflow.sources.headers import mail_log_headers
from claimflow.sources.tables import STORED_TABLE, read_table
from claimflow.specs import FEEDS, GOODWILL, TOTAL_LOSS, FeedSpec


class MailboxRun:
    """Shared stages of one run over decoded messages and their sheet rows.

    ``messages``: message_id, arrival_seq, sender, subject, mail_time, attachment_name.
    ``sheets``: message_id, row_idx, datemode, cells, error.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: DataFrame,
        sheets: DataFrame,
        allowlist: DataFrame,
        stored: dict[str, DataFrame],
        run_ts: datetime = DEFAULT_RUN_TS,
        name: str = "mailbox",
    ):
        ensure_importable(spark)
        self.spark = spark
        self._messages = messages
        self.sheets = sheets
        self.allowlist = allowlist
        self.stored = stored
        self.run_ts = run_ts
        self.name = name
        self._loads: dict[str, FeedLoad] = {}

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, self.name)

    @cached_property
    def messages(self) -> DataFrame:
        return self._messages.checkpoint(eager=True)

    @cached_property
    def ledger(self) -> DataFrame:
        status = audit.sheet_status(self.sheets)
        return audit.message_disposition(self.messages, self.allowlist, status).checkpoint(eager=True)

    def load(self, spec: FeedSpec) -> FeedLoad:
        if spec.name not in self._loads:
            self._loads[spec.name] = FeedLoad(
                spec=spec,
                loaded=loaded_messages(self.ledger, self.messages, spec.name),
                sheets=self.sheets,
                stored=self.stored[spec.name],
                run_ts=self.run_ts,
            )
        return self._loads[spec.name]

    def counts(self, specs=tuple(FEEDS.values())) -> DataFrame:
        out = None
        for spec in specs:
            c = self.load(spec).counts
            out = c if out is None else out.unionByName(c)
        return out

    def rejects(self, specs=tuple(FEEDS.values())) -> DataFrame:
        out = None
        for spec in specs:
            r = self.load(spec).rejects
            out = r if out is None else out.unionByName(r)
        return out

    def commit(self, specs=tuple(FEEDS.values()), reconcile: bool = True) -> dict[str, DataFrame]:
        """Write every output of the run, the ledger last, and return the new targets.

        Per feed: staging (replaced), rejects, counts and a new target version. The
        ledger is published only after every target version is committed, so a stopped
        run consumes nothing; a failed write raises before the ledger exists.
        """
        targets = {}
        base = self.run_dir
        for spec in specs:
            load = self.load(spec)
            if reconcile:
                audit.assert_balanced(load.reconciliation)
            snapshots.staging_overwrite(load.staging, f"{base}/{spec.name}/staging")
            snapshots.table_overwrite(load.rejects, f"{base}/{spec.name}/rejects")
            snapshots.table_overwrite(load.counts, f"{base}/{spec.name}/counts")
            root = f"{base}/{spec.name}/target"
            load.commit(root)
            targets[spec.name] = snapshots.target_read(self.spark, root)
        counts = self.counts(specs)
        rejects = self.rejects(specs)
        ledger = audit.published_ledger(self.ledger, specs)
        outbox = audit.load_report(ledger, self.messages, self.allowlist, counts, rejects)
        snapshots.table_overwrite(outbox, f"{base}/outbox")
        snapshots.table_overwrite(ledger, f"{base}/ledger")
        return targets


def header_log_run(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> MailboxRun:
    """A run over ``mail_log`` (decoded here) and ``sheet_cells``."""
    ensure_importable(spark)
    return MailboxRun(
        spark,
        messages=mail_log_headers(read_table(spark, data_dir, "mail_log")),
        sheets=read_table(spark, data_dir, "sheet_cells"),
        allowlist=read_table(spark, data_dir, "allowlist"),
        stored={name: read_table(spark, data_dir, table) for name, table in STORED_TABLE.items()},
        run_ts=run_ts,
        name="header-log",
    )


# ---- decoding, admission and routing --------------------------------------------------


def decoded_header_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender, subject, send time and attachment name per logged message."""
    ensure_importable(spark)
    h = mail_log_headers(read_table(spark, data_dir, "mail_log"))
    return h.select("message_id", "arrival_seq", "sender", "subject", "mail_time", "attachment_name", "error")


def admitted_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-list verdict and reply address per logged message with a sender."""
    ensure_importable(spark)
    h = mail_log_headers(read_table(spark, data_dir, "mail_log"))
    return sender_allowlist(h, read_table(spark, data_dir, "allowlist"))


def listed_sender_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each listed sender seen in the header log, with message counts."""
    ensure_importable(spark)
    h = mail_log_headers(read_table(spark, data_dir, "mail_log"))
    return sender_spellings(h, read_table(spark, data_dir, "allowlist"))


def routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds each logged message goes to, by keyword in its decoded subject."""
    ensure_importable(spark)
    return subject_route(mail_log_headers(read_table(spark, data_dir, "mail_log")))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of this run and read it back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    snapshots.table_overwrite(df, path)
    return spark.read.parquet(path)


def disposition_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, consumption and reply flag per logged message and feed, as written to the ledger table."""
    return _written(spark, header_log_run(spark, data_dir).ledger, "ledger")


# ---- one feed's stages ---------------------------------------------------------------


def _staging(spark, data_dir, spec):
    staging = header_log_run(spark, data_dir).load(spec).staging.drop("arrival_seq")
    return _written(spark, staging, f"{spec.name}-staging")


def goodwill_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed and stamped goodwill rows of every loaded message."""
    return _staging(spark, data_dir, GOODWILL)


def total_loss_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed and stamped total-loss rows of every loaded message."""
    return _staging(spark, data_dir, TOTAL_LOSS)


def _rejects(spark, data_dir, spec):
    rejects = header_log_run(spark, data_dir).load(spec).rejects.select("message_id", "row_idx", "label", "errors")
    return _written(spark, rejects, f"{spec.name}-rejects")


def goodwill_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodwill rows that pass the filter but cannot be stored, with label and reasons."""
    return _rejects(spark, data_dir, GOODWILL)


def total_loss_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-loss rows that pass the filter but cannot be stored, with label and reasons."""
    return _rejects(spark, data_dir, TOTAL_LOSS)


def _latest(spark, data_dir, spec):
    k1, k2 = spec.keys
    return header_log_run(spark, data_dir).load(spec).latest.select("message_id", k1, k2, "row_idx")


def goodwill_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, the goodwill row kept for each key: latest report_date, then row."""
    return _latest(spark, data_dir, GOODWILL)


def total_loss_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, the total-loss row kept for each key: latest ask_price_start (blank first)."""
    return _latest(spark, data_dir, TOTAL_LOSS)


def _actions(spark, data_dir, spec):
    k1, k2 = spec.keys
    return header_log_run(spark, data_dir).load(spec).replay.actions.select(
        "message_id", "arrival_seq", k1, k2, "action"
    )


def goodwill_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each deduplicated goodwill row did when replayed in arrival order."""
    return _actions(spark, data_dir, GOODWILL)


def total_loss_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each deduplicated total-loss row did when replayed in arrival order."""
    return _actions(spark, data_dir, TOTAL_LOSS)


def _load(spark, data_dir, spec):
    run = header_log_run(spark, data_dir)
    return run.commit(specs=(spec,))[spec.name]


def goodwill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goodwill table after every loaded message, committed as a new version."""
    return _load(spark, data_dir, GOODWILL)


def total_loss_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total-loss table after every loaded message, committed as a new version."""
    return _load(spark, data_dir, TOTAL_LOSS)


# ---- audits --------------------------------------------------------------------------


def message_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows imported, failed and merged per loaded message and feed."""
    return _written(spark, header_log_run(spark, data_dir).counts(), "counts")


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded message and feed, sheet rows = filtered + imported + failed."""
    run = header_log_run(spark, data_dir)
    out = run.load(GOODWILL).reconciliation.unionByName(run.load(TOTAL_LOSS).reconciliation)
    audit.assert_balanced(out)
    return out


def sender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded messages and summed counts per decoded sender and feed."""
    run = header_log_run(spark, data_dir)
    return audit.sender_load_summary(run.ledger, run.messages, run.counts())


def null_key_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts with a blank key part per message and feed."""
    run = header_log_run(spark, data_dir)
    return audit.null_key_inserts(run.load(GOODWILL).replay.actions, GOODWILL).unionByName(
        audit.null_key_inserts(run.load(TOTAL_LOSS).replay.actions, TOTAL_LOSS)
    )


def older_mail_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates where an older mail replaced a row written by a newer one."""
    run = header_log_run(spark, data_dir)
    return audit.older_mail_overwrites(run.load(GOODWILL).replay.steps, GOODWILL).unionByName(
        audit.older_mail_overwrites(run.load(TOTAL_LOSS).replay.steps, TOTAL_LOSS)
    )


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported values that the update guard kept out, such as senders correcting their own rows."""
    run = header_log_run(spark, data_dir)
    out = None
    for spec in (GOODWILL, TOTAL_LOSS):
        load = run.load(spec)
        ignored = audit.ignored_updates(load.replay.steps, load.latest, load.staging, load.stored, spec)
        out = ignored if out is None else out.unionByName(ignored)
    return _written(spark, out, "ignored-updates")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and messages per feed, column and reason over every loaded message."""
    return audit.reject_reasons(header_log_run(spark, data_dir).rejects())


def outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies due per message and feed: status line, rejected rows and counts."""
    run = header_log_run(spark, data_dir)
    return _written(spark, audit.load_report(run.ledger, run.messages, run.allowlist, run.counts(), run.rejects()), "outbox")


def unreadable_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to submitters whose workbook did not open: which mail and which file failed."""
    run = header_log_run(spark, data_dir)
    failed = run.ledger.filter(F.col("status") == "unreadable")
    return _written(spark, audit.failure_replies(failed, run.messages, run.allowlist), "outbox")


def claim_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim number, what the final tables hold of it: goodwill settlements and total losses."""
    run = header_log_run(spark, data_dir)
    return audit.claim_overview(run.load(GOODWILL).replay.snapshot, run.load(TOTAL_LOSS).replay.snapshot)


def key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored key, every step that led to its current values: the stored row, then each message."""
    run = header_log_run(spark, data_dir)
    steps = [audit.key_history(run.load(spec).replay.actions, run.load(spec).latest, run.stored[spec.name], spec) for spec in (GOODWILL, TOTAL_LOSS)]
    return steps[0].unionByName(steps[1])
