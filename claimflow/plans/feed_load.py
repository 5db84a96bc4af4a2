"""One feed's load over many messages: filter, type, quarantine, dedup, ordered upsert.

Data movement, for a run over many messages:

1. The rows of loaded messages are joined to their message, filtered and typed in staged, codegen'd
   projections. They are written as Parquet, which serves staging, rejects, counts and the dedup from one pass
   over the cells.
2. Typed rows that occur several times are found by their two ids alone; only they are shuffled, to keep one of each.
3. The per-(message, key) dedup and the ordered fold move only ids, keys, sender and mail time.
4. The sheet columns are fetched once, for the rows that end up in the target; stored rows of untouched
   keys never move.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.audit import load_counts, row_reconciliation
from claimflow.operators.merge import ReplayResult, latest_per_key, ordered_replay
from claimflow.operators.rows import typed_select
from claimflow.session import written
from claimflow.sinks import snapshots
from claimflow.specs import FeedSpec

# Time stamped as create/update time of rows written by a run, unless a run gives its own.
DEFAULT_RUN_TS = datetime(2020, 1, 1, 0, 0, 0)


def loaded_messages(ledger: DataFrame, messages: DataFrame, feed: str) -> DataFrame:
    """Messages whose ledger status for ``feed`` is 'loaded', with their lineage fields."""
    ids = ledger.filter((F.col("feed") == feed) & (F.col("status") == "loaded")).select("message_id")
    return messages.join(ids, "message_id", "left_semi").select(
        "message_id",
        "arrival_seq",
        F.col("sender").alias("mail_sender"),
        "mail_time",
    )


def readable_rows(sheets: DataFrame) -> DataFrame:
    """Sheet rows of workbooks that opened: message_id, row_idx, datemode, cells."""
    return sheets.filter(F.col("error").isNull() & F.col("row_idx").isNotNull()).select("message_id", "row_idx", "datemode", "cells")


def distinct_sheet_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with one of each group that is equal in message_id and row_idx.

    Most rows occur once and stay where they are: the ids of repeated ones are found first.
    """
    ids = ["message_id", "row_idx"]
    repeated = written(rows.groupBy(*ids).agg(F.count("*").alias("times")).filter("times > 1").select(*ids), "repeated-rows")
    if repeated.isEmpty():
        return rows
    one_of_each = written(rows.join(repeated, ids, "left_semi").dropDuplicates(ids), "one-of-each")
    return rows.join(repeated, ids, "left_anti").unionByName(one_of_each)


def typed_rows(loaded: DataFrame, sheets: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every distinct sheet row of the loaded messages, typed for ``spec`` and stored.

    Columns: message_id, arrival_seq, row_idx, kept, <sheet columns>, mail_sender,
    mail_time, label, errors. ``kept`` is the feed's row filter; typed values, label and
    errors are only set on kept rows. The cells, by far the most of a sheet, are read once.
    """
    rows = readable_rows(sheets).join(written(loaded, "loaded-messages"), "message_id")
    typed = typed_select(rows, spec, ["message_id", "arrival_seq", "row_idx", "mail_sender", "mail_time"])
    typed = typed.select(
        "message_id",
        "arrival_seq",
        "row_idx",
        "kept",
        *spec.sheet_names,
        "mail_sender",
        "mail_time",
        "label",
        "errors",
    )
    return distinct_sheet_rows(written(typed, "typed-rows"))


@dataclass
class FeedLoad:
    """Lazily computed outputs of one feed's load; each stage is computed once."""

    spec: FeedSpec
    loaded: DataFrame
    sheets: DataFrame
    stored: DataFrame
    run_ts: datetime = DEFAULT_RUN_TS
    num_partitions: int | None = None

    @cached_property
    def typed(self) -> DataFrame:
        return typed_rows(self.loaded, self.sheets, self.spec)

    @cached_property
    def staging(self) -> DataFrame:
        """Accepted rows: kept by the filter and storable; one per distinct sheet row."""
        cols = ["message_id", "arrival_seq", "row_idx", *self.spec.sheet_names, "mail_sender", "mail_time"]
        return self.typed.filter(F.col("kept") & (F.size("errors") == 0)).select(*cols)

    @cached_property
    def rejects(self) -> DataFrame:
        """Kept rows that cannot be stored, with their label and reasons."""
        return self.typed.filter(F.col("kept") & (F.size("errors") > 0)).select(
            "message_id", F.lit(self.spec.name).alias("feed"), "row_idx", "label", "errors"
        )

    @cached_property
    def latest(self) -> DataFrame:
        """One row per (message, key), chosen by the feed's ordering date."""
        return latest_per_key(self.staging, self.spec)

    @cached_property
    def replay(self) -> ReplayResult:
        return ordered_replay(self.stored, self.latest, self.staging, self.spec, self.run_ts, self.num_partitions)

    def commit(self, root: str, version: int | None = None, base: int | None = None) -> None:
        """Write the table after this load as ``version`` (by default the next) of the target at ``root``.

        With ``base``, the version that it continues from, only the buckets in which an incoming key lies are
        read, folded and written; ``stored`` is then what they hold. Call it before using the replay.
        """
        if base is None:
            snapshots.target_commit(self.replay.snapshot, root, self.spec.keys, version)
            return
        touched = snapshots.touched_buckets(self.latest, root, base)
        self.stored = snapshots.target_read(self.stored.sparkSession, root, base, touched)
        snapshots.target_commit(self.replay.snapshot, root, self.spec.keys, version, base, touched)

    @cached_property
    def counts(self) -> DataFrame:
        return load_counts(self.loaded, self.typed, self.replay.actions, self.spec.name)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return row_reconciliation(self.loaded, self.sheets, self.typed, self.spec.name)
