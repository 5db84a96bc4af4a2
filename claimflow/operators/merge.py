"""Dedup per message, the guarded upsert, and its ordered replay over many messages.

Guard (a conjunction, not last-write-wins): a stored row with the same key is replaced
only when stored and incoming sender are both non-NULL and differ AND stored and
incoming mail time are both non-NULL and differ. A row whose key has a NULL part never
matches and is always inserted. An update replaces every column but the keys and
create_time, NULLs included.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators import fold
from claimflow.specs import FeedSpec


def latest_per_key(accepted: DataFrame, spec: FeedSpec) -> DataFrame:
    """The row that stands for each (message, key): the greatest ordering date, a NULL date ranking first.

    Ties go to the highest row_idx. NULL key parts group together. Dedup never spans
    messages. Only what the replay compares is carried along: message_id, arrival_seq, row_idx,
    the keys, mail_sender and mail_time. A partial aggregate combines a key that is repeated
    in one message before any shuffle; :func:`rows_of` fetches the other columns of the chosen rows.
    """
    k1, k2 = spec.keys
    rank = [F.col(spec.order_col).isNull().alias("blank"), F.col(spec.order_col).alias("date"), "row_idx", "arrival_seq", "mail_sender", "mail_time"]
    best = accepted.groupBy("message_id", k1, k2).agg(F.max(F.struct(*rank)).alias("best"))
    return best.select("message_id", "best.arrival_seq", "best.row_idx", k1, k2, "best.mail_sender", "best.mail_time")


def rows_of(chosen: DataFrame, accepted: DataFrame) -> DataFrame:
    """The whole rows of ``accepted`` that ``chosen`` names by message_id and row_idx."""
    return accepted.join(chosen.select("message_id", "row_idx"), ["message_id", "row_idx"], "left_semi")


def _null_key(spec: FeedSpec):
    k1, k2 = spec.keys
    return F.col(k1).isNull() | F.col(k2).isNull()


# Messages that may touch a key for its history to be folded as one array. The history of a
# key with more is cut into chunks of as many arrival positions, folded by several tasks.
DEFAULT_CHUNK_MESSAGES = 4096

_STEP_SCHEMA = (
    "message_id string, arrival_seq long, _k1 string, _k2 string, action string, old_message_id string, old_sid long, "
    "old_sender string, old_mail_time timestamp_ntz, new_sender string, new_mail_time timestamp_ntz"
)
_CURRENT = "struct<s: string, t: timestamp_ntz, at: int>"
NOTHING, STORED = -2, -1  # what ``at`` says of a current row that is not an incoming one


class ReplayResult:
    """The replay's outputs.

    ``snapshot``: the new target, one row per stored row plus one per insert.
    ``steps``: one row per incoming row and target row of its key (one in all for an insert), with what was
    done and the target row at that moment: ``old_message_id`` of the message that wrote it, or ``old_sid`` of the
    stored row (see :func:`stored_id`), and its sender and time.
    ``actions``: one row per incoming row; an update if any target row was replaced. The old sender and
    time are those of the replaced row with the latest mail.
    """

    def __init__(self, snapshot: DataFrame, steps, spec: FeedSpec, cut):
        self.snapshot = snapshot
        self._steps = steps
        self._spec = spec
        self._cut = cut

    @cached_property
    def steps(self) -> DataFrame:
        return self._cut(self._steps())

    @cached_property
    def actions(self) -> DataFrame:
        replaced = F.when(F.col("action") == "update", F.struct("old_mail_time", "old_sender"))
        several = self.steps.groupBy("message_id", *self._spec.keys).agg(
            F.max("arrival_seq").alias("arrival_seq"), F.max("action").alias("action"), F.max(replaced).alias("old"),
            F.max("new_sender").alias("new_sender"), F.max("new_mail_time").alias("new_mail_time"),
        )
        return several.select(
            "message_id", "arrival_seq", *self._spec.keys, "action", F.col("old.old_sender").alias("old_sender"), F.col("old.old_mail_time").alias("old_mail_time"),
            "new_sender", "new_mail_time",
        )


def stored_id(spec: FeedSpec):
    """Identity of a stored row: a hash of its values.

    It is stable under recomputation, and two identical stored rows take identical steps, so sharing an id is harmless.
    """
    return F.xxhash64(*[F.col(c) for c in spec.target_names])


def ordered_replay(
    stored: DataFrame,
    latest: DataFrame,
    rows: DataFrame,
    spec: FeedSpec,
    run_ts,
    num_partitions: int | None = None,
    checkpoint: bool = True,
    chunk_messages: int = DEFAULT_CHUNK_MESSAGES,
) -> ReplayResult:
    """Apply many messages' deduplicated rows to ``stored`` in ascending arrival_seq.

    Each message sees the result of the previous ones: a left fold per key with the
    guard as its step. The incoming rows of a key are gathered as one sorted array and folded
    by a built-in higher-order function. Keys that more than ``chunk_messages`` messages touch are
    folded in chunks by several tasks instead (see :mod:`claimflow.operators.fold`).

    ``latest`` holds message_id, arrival_seq, row_idx, the keys, mail_sender and mail_time, with at most one row per
    (message, key). Only these narrow columns are folded; the sheet columns are fetched from ``rows``, by
    message_id and row_idx, for the final row of each key. Keys touched by no incoming row are never shuffled.
    """
    k1, k2 = spec.keys
    ts = F.lit(run_ts).cast("timestamp_ntz")
    target_cols = spec.target_names
    n = num_partitions or int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if checkpoint else df

    latest = cut(latest.select("message_id", "arrival_seq", "row_idx", k1, k2, "mail_sender", "mail_time"))
    null_key_in = latest.filter(_null_key(spec))
    keyed_in = latest.filter(~_null_key(spec))

    counts = keyed_in.groupBy(F.col(k1).alias("_k1"), F.col(k2).alias("_k2")).agg(F.count("*").alias("messages"))
    counts = cut(counts)
    touched = counts.select(F.col("_k1").alias(k1), F.col("_k2").alias(k2))
    busy = counts.filter(F.col("messages") > chunk_messages).select("_k1", "_k2")
    stored_keyed = stored.filter(~_null_key(spec))
    stored_touched = stored_keyed.join(touched, [k1, k2], "left_semi").withColumn("_sid", stored_id(spec))
    stored_untouched = stored.filter(_null_key(spec)).unionByName(
        stored_keyed.join(touched, [k1, k2], "left_anti")
    )

    incoming = keyed_in.select(
        F.col(k1).alias("_k1"), F.col(k2).alias("_k2"), "arrival_seq", "message_id", "row_idx", "mail_sender", "mail_time"
    )
    states = stored_touched.select(
        F.col(k1).alias("_k1"), F.col(k2).alias("_k2"), F.col("_sid").alias("sid"), F.col("mail_sender").alias("st_s"),
        F.col("mail_time").alias("st_t"), F.col("create_time").alias("st_create"),
    )
    if busy.isEmpty():
        finals, steps = _folded_arrays(incoming, states, cut)
    else:
        few = [df.join(busy, ["_k1", "_k2"], "left_anti") for df in (incoming, states)]
        many = [df.join(busy, ["_k1", "_k2"], "left_semi") for df in (incoming, states)]
        finals, few_steps = _folded_arrays(*few, cut)
        chunk_finals, many_steps = _folded_chunks(*many, cut, n, chunk_messages)
        finals = finals.unionByName(chunk_finals)

        def steps() -> DataFrame:
            return few_steps().unionByName(many_steps())

    def all_steps() -> DataFrame:
        inserted = null_key_in.select(
            "message_id", "arrival_seq", k1, k2, F.lit("insert").alias("action"), F.col("mail_sender").alias("new_sender"), F.col("mail_time").alias("new_mail_time")
        )
        return steps().withColumnsRenamed({"_k1": k1, "_k2": k2}).unionByName(inserted, allowMissingColumns=True)

    # Final rows: the incoming row a key ends on, or its stored row when never replaced.
    written = finals.filter(F.col("sid").isNull()).select("message_id", "row_idx", F.col("create_time").alias("_created"))
    written = written.unionByName(null_key_in.select("message_id", "row_idx", F.lit(None).cast("timestamp_ntz").alias("_created")))
    fresh = {"create_time": F.coalesce("_created", ts), "update_time": ts}
    new_rows = rows.join(written, ["message_id", "row_idx"]).select(*[fresh.get(c, F.col(c)).alias(c) for c in target_cols])
    kept = finals.filter(F.col("sid").isNotNull()).select(F.col("_k1").alias(k1), F.col("_k2").alias(k2), F.col("sid").alias("_sid"))
    kept_stored = stored_touched.join(kept, [k1, k2, "_sid"], "left_semi").select(*target_cols)
    snapshot = stored_untouched.select(*target_cols).unionByName(kept_stored).unionByName(new_rows)
    snapshot = snapshot.select(*[F.col(f.name).cast(f.dataType) for f in spec.target_schema.fields])
    return ReplayResult(snapshot, all_steps, spec, cut)


def _folded_arrays(incoming: DataFrame, states: DataFrame, cut):
    """Fold each key's incoming rows as one array, once per stored row of the key; ``(finals, steps)``."""
    arrays = incoming.groupBy("_k1", "_k2").agg(
        F.sort_array(F.collect_list(F.struct("arrival_seq", "message_id", "row_idx", F.col("mail_sender").alias("s"), F.col("mail_time").alias("t")))).alias("rows")
    )
    stored = states.withColumn("at", F.lit(STORED))
    pairs = arrays.join(stored, ["_k1", "_k2"], "left").withColumn("at", F.coalesce("at", F.lit(NOTHING)))

    first = F.struct(
        F.struct(F.col("st_s").alias("s"), F.col("st_t").alias("t"), "at").cast(_CURRENT).alias("now"), F.array().cast("array<int>").alias("before")
    )

    def step(state, row):
        now = state["now"]
        replaces = (now["at"] == NOTHING) | guard(now["s"], now["t"], row["s"], row["t"])
        return F.struct(F.when(replaces, row).otherwise(now).cast(_CURRENT).alias("now"), F.concat(state["before"], F.array(now["at"])).alias("before"))

    numbered = F.transform("rows", lambda row, i: F.struct(row["s"].alias("s"), row["t"].alias("t"), i.alias("at")).cast(_CURRENT))
    folded = cut(pairs.withColumn("done", F.aggregate(numbered, first, step)))

    last = F.get("rows", F.col("done.now.at"))
    finals = folded.select(
        "_k1", "_k2", F.when(F.col("done.now.at") == STORED, F.col("sid")).alias("sid"), last["message_id"].alias("message_id"), last["row_idx"].alias("row_idx"),
        F.col("st_create").alias("create_time"),
    )

    def steps() -> DataFrame:
        each = folded.select("*", F.posexplode("rows").alias("i", "row"))
        old_at = F.get("done.before", F.col("i"))
        after = F.coalesce(F.get("done.before", F.col("i") + 1), F.col("done.now.at"))
        old = F.get("rows", old_at)
        from_stored = old_at == STORED
        action = F.when(old_at == NOTHING, "insert").when(after == F.col("i"), "update").otherwise("skip")
        return each.select(
            "row.message_id", "row.arrival_seq", "_k1", "_k2", action.alias("action"), old["message_id"].alias("old_message_id"), F.when(from_stored, F.col("sid")).alias("old_sid"),
            F.when(from_stored, F.col("st_s")).otherwise(old["s"]).alias("old_sender"), F.when(from_stored, F.col("st_t")).otherwise(old["t"]).alias("old_mail_time"),
            F.col("row.s").alias("new_sender"), F.col("row.t").alias("new_mail_time"),
        )

    return finals, steps


def _folded_chunks(incoming: DataFrame, states: DataFrame, cut, n: int, chunk_messages: int):
    """The same fold with each key's history cut into chunks; ``(finals, steps)``.

    1. each (key, chunk of ``chunk_messages`` arrival positions) is summarized in parallel;
    2. per key, the current row is carried through the chunk summaries in order (a few
       narrow values per chunk);
    3. each chunk labels its rows from the states found in step 2, in parallel.
    """
    chunk = F.floor(F.col("arrival_seq") / F.lit(chunk_messages)).cast("long")
    summarized = cut(
        incoming.withColumn("chunk", chunk).repartition(n, "_k1", "_k2", "chunk")
        .sortWithinPartitions("_k1", "_k2", "chunk", "arrival_seq", "message_id")
        .mapInArrow(fold.summarize_chunks, fold.SUMMARY_SCHEMA)
    )
    rows = summarized.filter("pos is not null")
    summaries = summarized.filter("pos is null").select("_k1", "_k2", "chunk", "slots")
    stored = states.withColumn("chunk", F.lit(-(2**63)).cast("long"))
    chain = cut(
        summaries.unionByName(stored, allowMissingColumns=True).repartition(n, "_k1", "_k2")
        .sortWithinPartitions("_k1", "_k2", "chunk")
        .mapInArrow(fold.chain_chunks, fold.CHAIN_SCHEMA)
    )
    finals = chain.filter("final").select("_k1", "_k2", "sid", "message_id", "row_idx", "create_time")

    def steps() -> DataFrame:
        labelled = rows.unionByName(chain.filter("not final").drop("final", "create_time", "row_idx"), allowMissingColumns=True)
        return (
            labelled.repartition(n, "_k1", "_k2", "chunk").sortWithinPartitions("_k1", "_k2", "chunk", F.col("pos").asc_nulls_first())
            .mapInArrow(fold.label_chunks, _STEP_SCHEMA)
        )

    return finals, steps


def guard(stored_sender, stored_time, new_sender, new_time):
    """The update guard as a Column: both senders and both times present and different."""
    return F.coalesce(
        stored_sender.isNotNull()
        & new_sender.isNotNull()
        & (stored_sender != new_sender)
        & stored_time.isNotNull()
        & new_time.isNotNull()
        & (stored_time != new_time),
        F.lit(False),
    )


def guarded_upsert(target: DataFrame, source: DataFrame, spec: FeedSpec, run_ts) -> tuple[DataFrame, DataFrame]:
    """One merge step: apply one message's deduplicated rows to ``target``.

    Equi-join on the two keys (``==``, so NULL keys never match). Returns (new target,
    actions) where each source row is marked insert, update or skip.
    """
    k1, k2 = spec.keys
    ts = F.lit(run_ts).cast("timestamp_ntz")
    cols = spec.target_names
    t = target.alias("t")
    s = source.alias("s")
    cond = (F.col(f"t.{k1}") == F.col(f"s.{k1}")) & (F.col(f"t.{k2}") == F.col(f"s.{k2}"))
    j = t.join(s, cond, "full_outer")
    t_present = F.col(f"t.{k1}").isNotNull() & F.col(f"t.{k2}").isNotNull() & F.col(f"s.{k1}").isNotNull()
    s_present = F.col("s.message_id").isNotNull()
    upd = guard(F.col("t.mail_sender"), F.col("t.mail_time"), F.col("s.mail_sender"), F.col("s.mail_time"))
    action = (
        F.when(s_present & ~t_present, F.lit("insert"))
        .when(s_present & upd, F.lit("update"))
        .when(s_present, F.lit("skip"))
        .otherwise(F.lit("keep"))
    )
    j = j.withColumn("action", action)

    def pick(c):
        if c in spec.keys:
            return F.when(F.col("action") == "insert", F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        if c == "create_time":
            return F.when(F.col("action") == "insert", ts).otherwise(F.col("t.create_time")).alias(c)
        if c == "update_time":
            return F.when(F.col("action").isin("insert", "update"), ts).otherwise(F.col("t.update_time")).alias(c)
        return F.when(F.col("action").isin("insert", "update"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    # A target row matched by a skipped source row is still kept; an unmatched
    # source row with no target side becomes its own row.
    new_target = j.filter(F.col(f"t.{k1}").isNotNull() | F.col("t.create_time").isNotNull() | s_present).select(
        *[pick(c) for c in cols]
    )
    actions = j.filter(s_present).select(
        F.col("s.message_id").alias("message_id"),
        F.col(f"s.{k1}").alias(k1),
        F.col(f"s.{k2}").alias(k2),
        "action",
    )
    return new_target, actions
