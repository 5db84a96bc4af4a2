"""One job per pipeline stage, each running a single operator over the whole tables.

These let a data team inspect or time one stage in isolation on the real inputs: the
cell functions over every sheet cell, the row filters and projections over every loaded
message, one guarded merge step, and the sinks. Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.scalars import (
    cell_coerce,
    mail_time_format,
    mail_time_parse,
    serial_to_timestamp,
    strip_whitespace,
)
from claimflow.operators.merge import guarded_upsert, rows_of
from claimflow.operators.rows import branch_filter, lineage_stamp, numeric_cell_filter, project_rows
from claimflow.plans.feed_load import loaded_messages
from claimflow.plans.header_log import header_log_run
from claimflow.session import ensure_importable, new_run_dir
from claimflow.sinks import snapshots
from claimflow.sources.tables import read_table
from claimflow.specs import FEEDS, GOODWILL, TOTAL_LOSS


# Equivalent SQL (DuckDB, tables registered as views by name) for the jobs below that a
# plain query can state.
SHEET_CELLS_CTE = """
WITH sheet_rows AS (
    SELECT DISTINCT ON (message_id, row_idx) message_id, row_idx, datemode, cells
    FROM sheet_cells WHERE cells IS NOT NULL
),
all_cells AS (
    SELECT message_id, row_idx, datemode, unnest(range(len(cells))) AS pos, unnest(cells) AS cell
    FROM sheet_rows
)
"""

STRIPPED_TEXT_CELLS_SQL = SHEET_CELLS_CTE + """
SELECT message_id, row_idx, pos, cell.text AS text,
       replace(replace(replace(replace(cell.text, ' ', ''), chr(10), ''), chr(9), ''), chr(13), '') AS stripped
FROM all_cells WHERE cell.kind = 'text'
"""

SERIAL_DATES_SQL = SHEET_CELLS_CTE + """
SELECT message_id, row_idx, pos, datemode, cell.num AS num,
       CASE WHEN (datemode = 0 AND cell.num >= 61 AND cell.num < 2958466)
              OR (datemode = 1 AND cell.num >= 1 AND cell.num < 2957004)
            THEN (CASE WHEN datemode = 1 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END)
                 + to_days(CAST(floor(cell.num) AS INTEGER))
                 + to_seconds(CAST(round_even((cell.num - floor(cell.num)) * 86400.0, 0) AS BIGINT))
       END AS timestamp
FROM all_cells WHERE cell.kind = 'number'
"""

PARSED_MAIL_TIMES_SQL = """
WITH log AS (SELECT DISTINCT ON (message_id) message_id, date_raw FROM mail_log),
parsed AS (
    SELECT message_id, date_raw,
           CASE WHEN regexp_full_match(date_raw,
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0800')
                THEN try_strptime(date_raw, '%a, %d %b %Y %H:%M:%S +0800') END AS mail_time
    FROM log
)
SELECT message_id, date_raw, mail_time, strftime(mail_time, '%a, %-d %b %Y %H:%M:%S +0800') AS formatted FROM parsed
"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every distinct sheet row, with its position."""
    rows = read_table(spark, data_dir, "sheet_cells").filter(F.col("cells").isNotNull())
    rows = rows.dropDuplicates(["message_id", "row_idx"])
    return rows.select("message_id", "row_idx", "datemode", F.posexplode("cells").alias("pos", "cell"))


def stripped_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text cell with its spaces, tabs, CR and LF removed."""
    c = _cells(spark, data_dir).filter(F.col("cell.kind") == "text")
    return c.select("message_id", "row_idx", "pos", F.col("cell.text").alias("text"), strip_whitespace("cell.text").alias("stripped"))


def serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number cell read as a day serial in its workbook's date system (NULL when invalid)."""
    c = _cells(spark, data_dir).filter(F.col("cell.kind") == "number")
    return c.select(
        "message_id", "row_idx", "pos", "datemode", F.col("cell.num").alias("num"),
        serial_to_timestamp("cell.num", "datemode").alias("timestamp"),
    )


def parsed_mail_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged Date header parsed (exact +0800 layout only) and formatted back."""
    log = read_table(spark, data_dir, "mail_log").dropDuplicates(["message_id"])
    t = mail_time_parse("date_raw")
    return log.select("message_id", "date_raw", t.alias("mail_time"), mail_time_format(t).alias("formatted"))


def coerced_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell coerced to each column type: text, key, date and amount."""
    c = _cells(spark, data_dir)
    return c.select(
        "message_id", "row_idx", "pos", F.col("cell.kind").alias("kind"),
        cell_coerce("cell", "text").alias("as_text"),
        cell_coerce("cell", "key").alias("as_key"),
        cell_coerce("cell", "date", F.col("datemode")).alias("as_date"),
        cell_coerce("cell", "amount").alias("as_amount"),
    )


def _once(rows: DataFrame) -> DataFrame:
    """Sheet rows that occur several times, once; done last, when rows are few and narrow."""
    return rows.dropDuplicates(["message_id", "row_idx"])


def _loaded_rows(spark, data_dir, spec):
    run = header_log_run(spark, data_dir)
    loaded = loaded_messages(run.ledger, run.messages, spec.name)
    sheets = run.sheets.filter(F.col("error").isNull() & F.col("row_idx").isNotNull())
    return sheets.join(loaded, "message_id")


def branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-loss rows of loaded messages whose cleaned branch cell names the loaded branch."""
    rows = branch_filter(_loaded_rows(spark, data_dir, TOTAL_LOSS), TOTAL_LOSS.keep_pos, TOTAL_LOSS.keep_value)
    return _once(rows.select("message_id", "row_idx", F.get("cells", TOTAL_LOSS.keep_pos)["text"].alias("ck_branch")))


def numeric_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodwill rows of loaded messages whose amount cell has a numeric type."""
    rows = numeric_cell_filter(_loaded_rows(spark, data_dir, GOODWILL), GOODWILL.keep_pos)
    return _once(rows.select("message_id", "row_idx", F.get("cells", GOODWILL.keep_pos)["kind"].alias("amount_kind")))


def _projected(spark, data_dir, spec):
    return _once(project_rows(_loaded_rows(spark, data_dir, spec), spec))


def goodwill_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept goodwill rows typed by position, with label and reasons (empty when storable)."""
    return _projected(spark, data_dir, GOODWILL)


def total_loss_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept total-loss rows typed by position, with label and reasons (empty when storable)."""
    return _projected(spark, data_dir, TOTAL_LOSS)


def stamped_goodwill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted goodwill rows with the audit columns a fresh insert gets."""
    load = header_log_run(spark, data_dir).load(GOODWILL)
    return lineage_stamp(load.staging, load.run_ts)


def quarantine_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept row of both feeds: accepted or rejected, with its label and reasons."""
    run = header_log_run(spark, data_dir)
    out = None
    for spec in FEEDS.values():
        t = run.load(spec).typed.filter("kept").select(
            "message_id", F.lit(spec.name).alias("feed"), "row_idx", (F.size("errors") == 0).alias("accepted"), "label", "errors"
        )
        out = t if out is None else out.unionByName(t)
    return out


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, feed and key: the sheet row that survives the dedup."""
    run = header_log_run(spark, data_dir)
    out = None
    for spec in FEEDS.values():
        k1, k2 = spec.keys
        t = run.load(spec).latest.select(
            "message_id", F.lit(spec.name).alias("feed"), F.col(k1).alias("key1"), F.col(k2).alias("key2"), "row_idx"
        )
        out = t if out is None else out.unionByName(t)
    return out


def replay_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deduplicated row of both feeds: insert, update or skip, replayed in arrival order."""
    run = header_log_run(spark, data_dir)
    out = None
    for spec in FEEDS.values():
        k1, k2 = spec.keys
        t = run.load(spec).replay.actions.select(
            "message_id", F.lit(spec.name).alias("feed"), "arrival_seq", F.col(k1).alias("key1"),
            F.col(k2).alias("key2"), "action", "old_sender", "old_mail_time", "new_sender", "new_mail_time",
        )
        out = t if out is None else out.unionByName(t)
    return out


def first_message_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One guarded merge step for every key of both feeds: its first message against the stored table.

    Rows with a blank key part match nothing and are all inserted. One row per row of the merged tables.
    """
    run = header_log_run(spark, data_dir)
    out = None
    for spec in FEEDS.values():
        load = run.load(spec)
        k1, k2 = spec.keys
        keyed = F.col(k1).isNotNull() & F.col(k2).isNotNull()
        first = load.latest.filter(keyed).groupBy(k1, k2).agg(F.min(F.struct("arrival_seq", "message_id", "row_idx")).alias("first"))
        chosen = first.select("first.message_id", "first.row_idx").unionByName(load.latest.filter(~keyed).select("message_id", "row_idx"))
        merged, _ = guarded_upsert(load.stored, rows_of(chosen, load.staging), spec, load.run_ts)
        t = merged.select(
            F.lit(spec.name).alias("feed"), F.col(k1).alias("notificationno"), F.col(k2).alias("key2"), "create_time", "update_time", "mail_sender", "mail_time"
        )
        out = t if out is None else out.unionByName(t)
    return out


def staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' staging tables (replacing any previous) and read them back."""
    run = header_log_run(spark, data_dir)
    base = new_run_dir(spark, "staging")
    out = None
    for spec in FEEDS.values():
        path = f"{base}/{spec.name}"
        snapshots.staging_overwrite(run.load(spec).staging, path)
        t = spark.read.parquet(path).groupBy("message_id").count().withColumn("feed", F.lit(spec.name))
        out = t if out is None else out.unionByName(t)
    return out.select("message_id", "feed", F.col("count").alias("staged_rows"))


def committed_goodwill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the stored goodwill table, then its load as a second version; read the newest back."""
    ensure_importable(spark)
    root = f"{new_run_dir(spark, 'commit')}/goodwill/target"
    first = snapshots.target_commit(read_table(spark, data_dir, "claims_goodwill"), root, GOODWILL.keys)
    header_log_run(spark, data_dir).load(GOODWILL).commit(root, first + 1, base=first)
    return snapshots.target_read(spark, root).withColumn("version", F.lit(first + 1))


