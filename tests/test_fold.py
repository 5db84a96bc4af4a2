"""The chunked fold reproduces the sequential loop for any chunking (no Spark needed)."""

import random

from claimflow.operators.fold import chunk_pass, enter


def sequential(states, rows):
    cur = list(states) if states else [None]
    ref = ["stored"] * len(cur)
    applied = [False] * len(rows)
    for i, (s, t) in enumerate(rows):
        for j, st in enumerate(cur):
            if st is None or (None not in (st[0], st[1], s, t) and st[0] != s and st[1] != t):
                cur[j], ref[j], applied[i] = (s, t), i, True
    return applied, ref


def mark(nxt, entries):
    """Rows applied inside a chunk: the chains that start at the entry rows."""
    applied = [False] * len(nxt)
    for i in entries:
        while i is not None and not applied[i]:
            applied[i] = True
            i = nxt[i]
    return applied


def chunked(states, rows, span):
    cur = list(states) if states else [None]
    ref = ["stored"] * len(cur)
    applied = [False] * len(rows)
    for c0 in range(0, len(rows), span):
        s = [r[0] for r in rows[c0 : c0 + span]]
        t = [r[1] for r in rows[c0 : c0 + span]]
        nxt, end, summ = chunk_pass(s, t)
        entries = []
        for j, st in enumerate(cur):
            e = enter(summ, s, t, st)
            if e is not None:
                entries.append(e)
                cur[j], ref[j] = (s[end[e]], t[end[e]]), c0 + end[e]
        for i, a in enumerate(mark(nxt, entries)):
            applied[c0 + i] = a
    return applied, ref


def test_chunked_fold_equals_sequential_loop():
    rng = random.Random(11)
    senders, times = ["a", "b", "c", None], [0, 1, 2, None]
    for _ in range(20000):
        rows = [(rng.choice(senders), rng.choice(times)) for _ in range(rng.randint(1, 14))]
        states = [(rng.choice(senders), rng.choice(times)) for _ in range(rng.choice([0, 0, 1, 2]))]
        span = rng.randint(1, 6)
        assert chunked(states, rows, span) == sequential(states, rows), (states, rows, span)


def test_one_sender_never_corrects_itself():
    rows = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 3)]
    nxt, end, summ = chunk_pass([r[0] for r in rows], [r[1] for r in rows])
    assert nxt[0] == 2 and end[0] == 4
    assert nxt[1] == 3 and nxt[2] == 4 and nxt[3] is None
    assert enter(summ, [r[0] for r in rows], [r[1] for r in rows], ("a", 9)) == 2
