"""Chunked evaluation of the guarded fold, so one key's history can be split across tasks.

The fold applies a key's incoming rows in arrival order; a row replaces the current one
only when both its sender and its mail time are present and differ from the current
row's. The step depends on the current row only through (sender, time), so a chunk of
consecutive rows can be summarized independently of the state it will be entered with:

* ``next[i]``: the row that replaces row ``i`` once ``i`` is current (first later row of
  the chunk whose sender and time both differ from row ``i``'s);
* ``end[i]``: the row that is current at the end of the chunk if ``i`` becomes current;
* six pointers (``f g q2 h h2 k`` below) that answer, for *any* entering (sender, time),
  which row is applied first, in constant time.

A key's chunks are then chained in order with a constant amount of work per chunk, and
the rows applied inside each chunk are found by following ``next`` from the entry row.
All of this is exact: it reproduces the sequential loop row for row. It serves keys with very
many messages; others are folded as one array (see :func:`claimflow.operators.merge.ordered_replay`).

Rows whose sender or time is missing never replace anything (they only start a chain as
an insert into an empty key), and a current row with a missing sender or time is never
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa

# Pointer slots of a summary: first qualifying row (f); first with another sender (g);
# first with another sender than f and another time than g (q2); first with another time
# (h); first with another time than f and another sender than h (h2); first with another
# sender and another time than f (k).
SLOTS = ("f", "g", "q2", "h", "h2", "k")


@dataclass
class Summary:
    f: int | None = None
    g: int | None = None
    q2: int | None = None
    h: int | None = None
    h2: int | None = None
    k: int | None = None


def query(summ: Summary, s, t, sender, time):
    """First row of the summarized rows with sender != ``sender`` and time != ``time``."""
    f = summ.f
    if f is None:
        return None
    sf, tf = s[f], t[f]
    if sf != sender and tf != time:
        return f
    if sf == sender and tf != time:
        g = summ.g
        if g is None:
            return None
        return g if t[g] != time else summ.q2
    if sf != sender and tf == time:
        h = summ.h
        if h is None:
            return None
        return h if s[h] != sender else summ.h2
    return summ.k


def chunk_pass(s: list, t: list):
    """Right-to-left pass over one chunk's rows (arrival order).

    Returns (next, end, summary) where positions index into the chunk.
    """
    m = len(s)
    nxt = [None] * m
    end = list(range(m))
    summ = Summary()
    for i in range(m - 1, -1, -1):
        si, ti = s[i], t[i]
        if si is None or ti is None:
            continue
        old = summ
        k = query(old, s, t, si, ti)
        if old.f is None:
            g = h = None
        else:
            g = old.f if s[old.f] != si else old.g
            h = old.f if t[old.f] != ti else old.h
        q2 = query(old, s, t, si, t[g]) if g is not None else None
        h2 = query(old, s, t, s[h], ti) if h is not None else None
        summ = Summary(f=i, g=g, q2=q2, h=h, h2=h2, k=k)
        nxt[i] = k
        if k is not None:
            end[i] = end[k]
    return nxt, end, summ


def enter(summ: Summary, s, t, state):
    """Where a state enters a chunk: (entry row or None).

    ``state`` is None for an empty key (the chunk's first row is inserted), else a
    (sender, time) pair.
    """
    if state is None:
        return 0
    sender, time = state
    if sender is None or time is None:
        return None
    return query(summ, s, t, sender, time)


# ---- Spark passes -------------------------------------------------------------------

TS = pa.timestamp("us")
FLUSH_ROWS = 8192

SLOT = "struct<pos: int, s: string, t: timestamp_ntz, message_id: string, row_idx: int, end_s: string, end_t: timestamp_ntz>"
SUMMARY_SCHEMA = (
    "_k1 string, _k2 string, chunk long, pos int, next_pos int, arrival_seq long, message_id string, mail_sender string, "
    f"mail_time timestamp_ntz, slots array<{SLOT}>"
)
CHAIN_SCHEMA = (
    "final boolean, _k1 string, _k2 string, chunk long, next_pos int, message_id string, row_idx int, sid long, "
    "mail_sender string, mail_time timestamp_ntz, empty boolean, create_time timestamp_ntz"
)

_SLOT_TYPE = pa.struct(
    [("pos", pa.int32()), ("s", pa.string()), ("t", TS), ("message_id", pa.string()), ("row_idx", pa.int32()), ("end_s", pa.string()), ("end_t", TS)]
)
_KEY = [("_k1", pa.string()), ("_k2", pa.string())]
_SUMMARY = pa.schema(
    [*_KEY, ("chunk", pa.int64()), ("pos", pa.int32()), ("next_pos", pa.int32()), ("arrival_seq", pa.int64()), ("message_id", pa.string()),
     ("mail_sender", pa.string()), ("mail_time", TS), ("slots", pa.list_(_SLOT_TYPE))]
)
_CHAIN = pa.schema(
    [("final", pa.bool_()), *_KEY, ("chunk", pa.int64()), ("next_pos", pa.int32()), ("message_id", pa.string()), ("row_idx", pa.int32()), ("sid", pa.int64()),
     ("mail_sender", pa.string()), ("mail_time", TS), ("empty", pa.bool_()), ("create_time", TS)]
)
_STEPS = pa.schema(
    [("message_id", pa.string()), ("arrival_seq", pa.int64()), *_KEY, ("action", pa.string()), ("old_message_id", pa.string()), ("old_sid", pa.int64()),
     ("old_sender", pa.string()), ("old_mail_time", TS), ("new_sender", pa.string()), ("new_mail_time", TS)]
)


def _batches(rows, schema: pa.Schema):
    """Arrow batches of at most ``FLUSH_ROWS`` of the given row dicts."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == FLUSH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _groups(batches, keys):
    """``(key tuple, rows)`` per run of equal keys in a sorted stream; only the current run is held."""
    current, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            key = tuple(row[k] for k in keys)
            if held and key != current:
                yield current, held
                held = []
            current = key
            held.append(row)
    if held:
        yield current, held


def summarize_chunks(batches):
    """Pass 1: per (key, chunk) each row with the one that would replace it, then a row of slots.

    A slot is a row at which a state may enter the chunk (the first row, then those in ``SLOTS``), with
    the row that is current at the end of the chunk in that case.
    """

    def rows():
        for (k1, k2, chunk), group in _groups(batches, ("_k1", "_k2", "chunk")):
            s, t = [r["mail_sender"] for r in group], [r["mail_time"] for r in group]
            nxt, end, summary = chunk_pass(s, t)
            key = {"_k1": k1, "_k2": k2, "chunk": chunk}
            for pos, row in enumerate(group):
                yield {**key, "pos": pos, "next_pos": nxt[pos], **{c: row[c] for c in ("arrival_seq", "message_id", "mail_sender", "mail_time")}}
            slots = []
            for pos in [0, *(getattr(summary, name) for name in SLOTS)]:
                last = None if pos is None else group[end[pos]]
                slots.append(last and {
                    "pos": pos, "s": s[pos], "t": t[pos], "message_id": last["message_id"], "row_idx": last["row_idx"], "end_s": last["mail_sender"], "end_t": last["mail_time"],
                })
            yield {**key, "slots": slots}

    yield from _batches(rows(), _SUMMARY)


def chain_chunks(batches):
    """Pass 2: per key, carry the current row(s) through the chunk summaries in order.

    Stored rows come first. Gives each state as it enters a chunk, with the row that replaces it there
    (``next_pos``), and in the end each ``final`` state. Only the states of one key are held.
    """

    def record(state, **more):
        return {**{c: state[c] for c in ("message_id", "row_idx", "sid", "mail_sender", "mail_time", "empty", "create_time")}, **more}

    def rows():
        key, states = None, []
        for batch in batches:
            for row in batch.to_pylist():
                own = {"_k1": row["_k1"], "_k2": row["_k2"]}
                if own != key:
                    yield from (record(state, final=True, **key) for state in states)
                    key, states = own, []
                if row["slots"] is None:
                    states.append({
                        "message_id": None, "row_idx": None, "sid": row["sid"], "mail_sender": row["st_s"], "mail_time": row["st_t"], "empty": False, "create_time": row["st_create"],
                    })
                    continue
                if not states:
                    states = [dict.fromkeys(("message_id", "row_idx", "sid", "mail_sender", "mail_time", "create_time")) | {"empty": True}]
                slots = {x["pos"]: x for x in row["slots"] if x is not None}
                summary = Summary(*(x and x["pos"] for x in row["slots"][1:]))
                s, t = {p: x["s"] for p, x in slots.items()}, {p: x["t"] for p, x in slots.items()}
                for i, state in enumerate(states):
                    at = enter(summary, s, t, None if state["empty"] else (state["mail_sender"], state["mail_time"]))
                    yield record(state, final=False, chunk=row["chunk"], next_pos=at, **own)
                    if at is not None:
                        last = slots[at]
                        states[i] = {
                            "message_id": last["message_id"], "row_idx": last["row_idx"], "sid": None, "mail_sender": last["end_s"], "mail_time": last["end_t"], "empty": False,
                            "create_time": state["create_time"],
                        }
        yield from (record(state, final=True, **key) for state in states)

    yield from _batches(rows(), _CHAIN)


def label_chunks(batches):
    """Pass 3: per (key, chunk), what each row did to each state that entered the chunk."""

    def rows():
        for (k1, k2, _), group in _groups(batches, ("_k1", "_k2", "chunk")):
            arrived = [r for r in group if r["pos"] is not None]
            for state in [r for r in group if r["pos"] is None]:
                old, awaited, empty = state, state["next_pos"], state["empty"]
                for row in arrived:
                    applied = row["pos"] == awaited
                    yield {
                        "message_id": row["message_id"], "arrival_seq": row["arrival_seq"], "_k1": k1, "_k2": k2, "action": "skip" if not applied else "insert" if empty else "update",
                        "old_message_id": old["message_id"], "old_sid": old["sid"], "old_sender": old["mail_sender"], "old_mail_time": old["mail_time"],
                        "new_sender": row["mail_sender"], "new_mail_time": row["mail_time"],
                    }
                    if applied:
                        old, awaited, empty = row, row["next_pos"], False

    yield from _batches(rows(), _STEPS)
