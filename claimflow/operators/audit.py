"""Per-message outcomes: the disposition ledger, load counts, reconciliation and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.merge import rows_of, stored_id
from claimflow.operators.routing import feed_array, normalized_allowlist
from claimflow.specs import FEEDS, FeedSpec

# Reply body text: status lines and the count line, as the submitters expect to read them.
SUCCESS_LINE = "邮件数据处理成功"
FAILURE_LINE = "邮件数据处理失败"
COUNT_LINE = "导入数据{imported}条,失败{failed}条，更新到最终表{merged}条"
UNREADABLE_NOTE = "打开附件失败"
EMPTY_NOTE = "附件为空"
CRLF = "\r\n"

LEDGER_COLUMNS = ["message_id", "feed", "status", "consumed", "reply"]


def sheet_status(sheet_rows: DataFrame) -> DataFrame:
    """Per message: whether its workbook failed to open and whether it has any row.

    A partial aggregate over three narrow columns, so the cell arrays are never read.
    """
    return sheet_rows.groupBy("message_id").agg(
        F.max(F.col("error").isNotNull()).alias("unreadable"),
        F.max(F.col("row_idx").isNotNull()).alias("has_rows"),
    )


def _pre_status(specs):
    feeds = feed_array("subject", specs)
    return (
        F.when(F.col("sender").isNull(), F.lit("bad_message"))
        .when(F.col("sender_key").isNull(), F.lit("refused"))
        .when(F.col("subject").isNull() | F.col("mail_time").isNull(), F.lit("bad_message"))
        .when(F.size(feeds) == 0, F.lit("unrouted"))
    )


def loadable_messages(messages: DataFrame, allowlist: DataFrame, specs=tuple(FEEDS.values())) -> DataFrame:
    """Ids of messages whose workbook a load would read: every status test before the
    workbook itself passes (listed sender, usable headers, a keyword, an attachment)."""
    allow = normalized_allowlist(allowlist)
    m = messages.join(allow, F.lower(messages["sender"]) == allow["sender_key"], "left")
    return m.filter(_pre_status(specs).isNull() & F.col("attachment_name").isNotNull()).select("message_id")


def message_disposition(
    messages: DataFrame,
    allowlist: DataFrame,
    sheets: DataFrame,
    specs=tuple(FEEDS.values()),
) -> DataFrame:
    """The ledger: one row per message and routed feed with status, consumed and reply.

    Statuses in the order they are tested: bad_message (no sender), refused (sender not
    listed), bad_message (subject or date unusable), unrouted (no keyword),
    no_attachment, unreadable, empty_sheet, loaded. Feed is NULL for the first four.
    ``messages`` carries message_id, sender, subject, mail_time, attachment_name;
    ``sheets`` is :func:`sheet_status` output.
    """
    allow = normalized_allowlist(allowlist)
    m = messages.join(allow, F.lower(messages["sender"]) == allow["sender_key"], "left")
    m = m.join(sheets, "message_id", "left")
    feeds = feed_array("subject", specs)
    m = m.withColumn("pre_status", _pre_status(specs))
    routed = m.select(
        "*",
        F.explode_outer(F.when(F.col("pre_status").isNull(), feeds)).alias("feed"),
    )
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(F.col("attachment_name").isNull(), F.lit("no_attachment"))
        .when(F.coalesce(F.col("unreadable"), F.lit(False)), F.lit("unreadable"))
        .when(~F.coalesce(F.col("has_rows"), F.lit(False)), F.lit("empty_sheet"))
        .otherwise(F.lit("loaded"))
    )
    ledger = routed.select("message_id", "feed", status.alias("status"))
    all_loaded = F.min(F.col("status") == "loaded").over(Window.partitionBy("message_id"))
    return ledger.select(
        "message_id",
        "feed",
        "status",
        all_loaded.alias("consumed"),
        F.col("status").isin("unreadable", "empty_sheet", "loaded").alias("reply"),
    )


def published_ledger(ledger: DataFrame, specs) -> DataFrame:
    """Ledger rows that a load of only some feeds may publish.

    Messages of other feeds are left out. A message that also belongs to a feed that was not
    loaded stays unconsumed, so a later load of that feed still finds it.
    """
    names = [spec.name for spec in specs]
    elsewhere = F.max(F.coalesce(~F.col("feed").isin(names), F.lit(False))).over(Window.partitionBy("message_id"))
    out = ledger.withColumn("consumed", F.col("consumed") & ~elsewhere)
    return out.filter(F.col("feed").isNull() | F.col("feed").isin(names)).select(*LEDGER_COLUMNS)


def load_counts(loaded: DataFrame, typed: DataFrame, actions: DataFrame, feed: str) -> DataFrame:
    """Per loaded message of one feed: rows imported, failed and merged (zeros included).

    ``typed`` is the feed's typed sheet rows with ``kept`` and ``errors``; ``actions`` the
    replay actions. Filtered rows count nowhere; merged is inserts plus applied updates.
    """
    rows = typed.groupBy("message_id").agg(
        F.count_if(F.col("kept") & (F.size("errors") == 0)).alias("imported"),
        F.count_if(F.col("kept") & (F.size("errors") > 0)).alias("failed"),
    )
    merged = actions.groupBy("message_id").agg(F.count_if(F.col("action").isin("insert", "update")).alias("merged"))
    out = loaded.select("message_id").join(rows, "message_id", "left").join(merged, "message_id", "left")
    return out.select(
        "message_id",
        F.lit(feed).alias("feed"),
        F.coalesce("imported", F.lit(0)).cast("long").alias("imported"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("merged", F.lit(0)).cast("long").alias("merged"),
    )


def row_reconciliation(loaded: DataFrame, sheets: DataFrame, typed: DataFrame, feed: str) -> DataFrame:
    """Per loaded message: sheet rows = filtered + imported + failed, checked on every row.

    The sheet rows are counted in the source, so a row that the load lost or doubled shows.
    """
    there = sheets.filter(F.col("error").isNull() & F.col("row_idx").isNotNull()).select("message_id", "row_idx").distinct()
    there = there.groupBy("message_id").agg(F.count("*").alias("sheet_rows"))
    agg = typed.groupBy("message_id").agg(
        F.count_if(~F.col("kept")).alias("filtered"),
        F.count_if(F.col("kept") & (F.size("errors") == 0)).alias("imported"),
        F.count_if(F.col("kept") & (F.size("errors") > 0)).alias("failed"),
    )
    out = loaded.select("message_id").join(there, "message_id", "left").join(agg, "message_id", "left")
    cols = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("sheet_rows", "filtered", "imported", "failed")}
    out = out.select("message_id", F.lit(feed).alias("feed"), *[v.alias(k) for k, v in cols.items()])
    return out.withColumn(
        "balanced", F.col("sheet_rows") == F.col("filtered") + F.col("imported") + F.col("failed")
    )


def assert_balanced(reconciliation: DataFrame) -> None:
    """Fail the run when any loaded message has rows that are not accounted for."""
    bad = reconciliation.filter(~F.col("balanced")).limit(5).collect()
    if bad:
        raise ValueError(f"unbalanced sheet rows for messages: {[r['message_id'] for r in bad]}")


def failure_body(note: str):
    """Which mail and which file a failure is about: sender, mail time, file name and what went wrong."""
    time = F.concat(F.date_format("mail_time", "EEE, dd MMM yyyy HH:mm:ss"), F.lit(" +0800"))
    return F.concat(
        F.lit(FAILURE_LINE + CRLF), F.concat_ws("---", "sender", time, F.coalesce("attachment_name", F.lit("")), F.lit(note))
    )


def load_report(ledger: DataFrame, messages: DataFrame, allowlist: DataFrame, counts: DataFrame, rejects: DataFrame) -> DataFrame:
    """The outbox: one reply per ledger row that earns one.

    A loaded message gets the success line, then each rejected row (label and reasons)
    in sheet order, then the count line. An unreadable or empty workbook gets the
    failure line, then the mail and file that failed. Nothing is sent; this is a table.
    """
    allow = normalized_allowlist(allowlist)
    replies = ledger.filter("reply").join(
        messages.select("message_id", "sender", "subject", "mail_time", "attachment_name"), "message_id"
    )
    replies = replies.join(allow, F.lower(replies["sender"]) == allow["sender_key"], "left")
    reject_lines = rejects.groupBy("message_id", "feed").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("row_idx", "label", "errors"))),
                lambda r: F.concat(F.lit(CRLF), r["label"], F.lit(CRLF), F.array_join(r["errors"], "; ")),
            ),
            "",
        ).alias("reject_text")
    )
    j = replies.join(counts, ["message_id", "feed"], "left").join(reject_lines, ["message_id", "feed"], "left")
    count_line = F.format_string(
        COUNT_LINE.replace("{imported}", "%d").replace("{failed}", "%d").replace("{merged}", "%d"),
        F.coalesce("imported", F.lit(0)),
        F.coalesce("failed", F.lit(0)),
        F.coalesce("merged", F.lit(0)),
    )
    body = (
        F.when(
            F.col("status") == "loaded",
            F.concat(F.lit(SUCCESS_LINE + CRLF), F.coalesce("reject_text", F.lit("")), F.lit(CRLF), count_line),
        )
        .when(F.col("status") == "unreadable", failure_body(UNREADABLE_NOTE))
        .when(F.col("status") == "empty_sheet", failure_body(EMPTY_NOTE))
    )
    return j.select(
        "message_id",
        "feed",
        F.col("reply_to"),
        F.concat(F.lit("Re:"), F.col("subject")).alias("subject"),
        body.alias("body"),
    )


def failure_replies(failed: DataFrame, messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The outbox rows of ledger rows whose workbook did not open."""
    allow = normalized_allowlist(allowlist)
    mail = failed.join(messages.select("message_id", "sender", "subject", "mail_time", "attachment_name"), "message_id")
    mail = mail.join(allow, F.lower("sender") == allow["sender_key"], "left")
    subject = F.concat(F.lit("Re:"), F.col("subject"))
    return mail.select("message_id", "feed", "reply_to", subject.alias("subject"), failure_body(UNREADABLE_NOTE).alias("body"))


def claim_overview(goodwill: DataFrame, total_loss: DataFrame) -> DataFrame:
    """Rows, amounts and latest mail of both tables per claim number; those without one are one row.

    Each table is summed up before they meet, so no amount is counted twice.
    """
    amount = F.lit(None).cast("decimal(18,2)")
    rows = goodwill.select("notificationno", "mail_time", F.lit(1).alias("g"), F.lit(0).alias("t"), "tr_amount", amount.alias("all_damage_loss"))
    rows = rows.unionByName(
        total_loss.select("notificationno", "mail_time", F.lit(0).alias("g"), F.lit(1).alias("t"), amount.alias("tr_amount"), "all_damage_loss")
    )
    return rows.groupBy("notificationno").agg(
        F.sum("g").alias("goodwill_rows"), F.sum("tr_amount").alias("tr_amount"), F.sum("t").alias("total_loss_rows"),
        F.sum("all_damage_loss").alias("all_damage_loss"), F.max("mail_time").alias("last_mail_time"),
    )


def key_history(actions: DataFrame, latest: DataFrame, stored: DataFrame, spec: FeedSpec) -> DataFrame:
    """Step 0 for each stored row of a key, then one step per message with a row for it.

    ``current`` marks the last step that was not skipped: it explains the values of today. Rows
    with a blank key part have no key and are left out.
    """
    k1, k2 = spec.keys
    keyed = F.col(k1).isNotNull() & F.col(k2).isNotNull()
    first = stored.filter(keyed).select(
        F.col(k1).alias("notificationno"), F.col(k2).alias("key2"), F.lit("stored").alias("action"), F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("long").alias("arrival_seq"), F.lit(None).cast("int").alias("row_idx"), "mail_sender", "mail_time",
    )
    # Stored rows that share a key are guarded each on their own; one update makes the step an update.
    done = actions.filter(keyed).groupBy("message_id", k1, k2).agg(F.max("arrival_seq").alias("arrival_seq"), F.max("action").alias("action"))
    rows = latest.select("message_id", k1, k2, "row_idx", "mail_sender", "mail_time")
    steps = done.join(rows, ["message_id", k1, k2]).select(
        F.col(k1).alias("notificationno"), F.col(k2).alias("key2"), "action", "message_id", "arrival_seq", "row_idx", "mail_sender", "mail_time"
    )
    key = Window.partitionBy("notificationno", "key2")
    every = first.unionByName(steps)
    order = F.dense_rank().over(key.orderBy(F.col("arrival_seq").asc_nulls_first()))
    before = F.max(F.col("arrival_seq").isNull()).over(key)
    every = every.withColumn("step", (order - before.cast("int")).cast("long"))
    applied = F.max(F.when(F.col("action") != "skip", F.col("step"))).over(key)
    return every.select(
        F.lit(spec.name).alias("feed"), "notificationno", "key2", "step", "action", "message_id", "arrival_seq", "row_idx", "mail_sender", "mail_time",
        (F.col("step") == applied).alias("current"),
    )


def sender_load_summary(ledger: DataFrame, messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Per decoded sender (case kept) and feed: loaded messages and summed counts."""
    loaded = ledger.filter(F.col("status") == "loaded").select("message_id", "feed")
    j = loaded.join(messages.select("message_id", "sender"), "message_id").join(counts, ["message_id", "feed"], "left")
    return j.groupBy("sender", "feed").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum("imported"), F.lit(0)).cast("long").alias("imported"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
        F.coalesce(F.sum("merged"), F.lit(0)).cast("long").alias("merged"),
    )


def null_key_inserts(actions: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per message: inserts whose key has a NULL part; each is a new, never-matching row."""
    k1, k2 = spec.keys
    return (
        actions.filter((F.col("action") == "insert") & (F.col(k1).isNull() | F.col(k2).isNull()))
        .groupBy("message_id")
        .agg(F.count("*").alias("null_key_rows"))
        .select("message_id", F.lit(spec.name).alias("feed"), "null_key_rows")
    )


def older_mail_overwrites(steps: DataFrame, spec: FeedSpec) -> DataFrame:
    """Updates where the incoming mail is older than the mail that wrote the replaced row.

    Where one mail replaced several target rows of equal key, the one with the newest mail is given.
    """
    k1, k2 = spec.keys
    older = steps.filter((F.col("action") == "update") & (F.col("new_mail_time") < F.col("old_mail_time")))
    newest = older.groupBy("message_id", k1, k2).agg(F.max(F.struct("old_mail_time", "old_sender", "new_sender", "new_mail_time")).alias("step"))
    return newest.select(
        F.lit(spec.name).alias("feed"), "message_id", F.col(k1).alias("notificationno"), F.col(k2).alias("key2"),
        "step.old_sender", "step.old_mail_time", "step.new_sender", "step.new_mail_time",
    )


def ignored_updates(steps: DataFrame, latest: DataFrame, accepted: DataFrame, stored: DataFrame, spec: FeedSpec) -> DataFrame:
    """Incoming rows that the guard kept out although their values differ from the target row of that moment.

    One row per incoming row and target row of equal key, with the names of the differing sheet
    columns (keys excepted) in sheet order. Text is compared exactly, NULL equals NULL. ``latest`` names the incoming rows,
    ``accepted`` and ``stored`` hold their values.
    """
    k1, k2 = spec.keys
    compared = [c for c in spec.sheet_names if c not in spec.keys]
    skipped = steps.filter(F.col("action") == "skip")
    # Per row one hash of its values: wide rows are fetched only where it differs.
    digest = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in compared])
    incoming = rows_of(latest, accepted).filter(F.col(k1).isNotNull() & F.col(k2).isNotNull()).select("message_id", k1, k2, digest.alias("digest"), F.struct(*compared).alias("values"))
    kept = incoming.select(F.col("message_id").alias("old_message_id"), k1, k2, F.col("digest").alias("old_digest"), F.col("values").alias("old_values"))
    before = stored.select(stored_id(spec).alias("old_sid"), k1, k2, digest.alias("old_digest"), F.struct(*compared).alias("old_values")).dropDuplicates(["old_sid", k1, k2])
    by_mail = skipped.filter("old_sid is null").join(kept, ["old_message_id", k1, k2])
    by_stored = skipped.filter("old_sid is not null").join(before, ["old_sid", k1, k2])
    pairs = by_mail.unionByName(by_stored).join(incoming, ["message_id", k1, k2]).filter("digest <> old_digest")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"values.{c}").eqNullSafe(F.col(f"old_values.{c}")), F.lit(c)) for c in compared]))
    return pairs.select(
        F.lit(spec.name).alias("feed"), "message_id", F.col(k1).alias("notificationno"), F.col(k2).alias("key2"), F.col("old_sender").alias("kept_sender"),
        F.col("old_mail_time").alias("kept_mail_time"), F.col("new_sender").alias("ignored_sender"), F.col("new_mail_time").alias("ignored_mail_time"), changed.alias("changed"),
    )


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Rejected rows per feed, column and reason: which cells submitters get wrong most.

    A reason reads '<column>: <what is wrong>'; reasons about the whole row have no column.
    One row per (feed, column, reason) with the number of rejected rows and messages.
    """
    exploded = rejects.select("message_id", "feed", "row_idx", F.explode("errors").alias("reason"))
    column = F.when(F.col("reason").contains(": "), F.split("reason", ": ", 2)[0])
    return (
        exploded.withColumn("column", column)
        .groupBy("feed", "column", "reason")
        .agg(F.count("*").alias("rows"), F.count_distinct("message_id").alias("messages"))
    )
