import random
from datetime import datetime, timedelta
from decimal import Decimal


from claimflow.operators import audit
from claimflow.operators.merge import guarded_upsert, latest_per_key, ordered_replay
from claimflow.specs import GOODWILL

RUN_TS = datetime(2020, 1, 1)
T0 = datetime(2018, 1, 1)


def hours(h):
    return None if h is None else T0 + timedelta(hours=h)


def target_row(k1, k2, sender, h, amount, create=datetime(2017, 1, 1)):
    row = {c: None for c in GOODWILL.target_names}
    row.update(notificationno=k1, insured=k2, mail_sender=sender, mail_time=hours(h), tr_amount=amount,
               report_date=datetime(2017, 6, 1), create_time=create, update_time=create)
    return row


def incoming_row(mid, seq, k1, k2, sender, h, amount):
    row = {c: None for c in GOODWILL.sheet_names}
    row.update(message_id=mid, arrival_seq=seq, notificationno=k1, insured=k2, mail_sender=sender,
               mail_time=hours(h), tr_amount=amount, report_date=datetime(2017, 7, 1))
    return row


def frames(spark, stored, incoming):
    st = spark.createDataFrame([tuple(r[c] for c in GOODWILL.target_names) for r in stored], GOODWILL.target_schema)
    cols = ["message_id", "arrival_seq", "row_idx", *GOODWILL.sheet_names, "mail_sender", "mail_time"]
    incoming = [{**r, "row_idx": i} for i, r in enumerate(incoming)]
    schema = "message_id string, arrival_seq long, row_idx int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in GOODWILL.target_schema.fields if f.name in GOODWILL.sheet_names
    ) + ", mail_sender string, mail_time timestamp_ntz"
    inc = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in incoming], schema)
    return st, inc


def final_rows(result):
    return sorted(
        (r["notificationno"] or "", r["insured"] or "", r["mail_sender"] or "", str(r["mail_time"]), str(r["tr_amount"]))
        for r in result.snapshot.collect()
    )


def test_guard_is_a_conjunction(spark):
    stored = [target_row("K", "P", "alice", 1, Decimal("1"))]
    cases = {
        ("bob", 2): "update",
        ("bob", 0): "update",
        ("alice", 2): "skip",
        ("bob", 1): "skip",
        (None, 2): "skip",
        ("bob", None): "skip",
    }
    for i, ((sender, h), expected) in enumerate(cases.items()):
        st, inc = frames(spark, stored, [incoming_row(f"m{i}", 1, "K", "P", sender, h, Decimal("2"))])
        res = ordered_replay(st, inc, inc, GOODWILL, RUN_TS, checkpoint=False)
        assert [r["action"] for r in res.actions.collect()] == [expected], (sender, h)


def test_update_replaces_row_keeps_create_time(spark):
    stored = [target_row("K", "P", "alice", 1, Decimal("5"))]
    st, inc = frames(spark, stored, [incoming_row("m1", 1, "K", "P", "bob", 2, None)])
    snap = ordered_replay(st, inc, inc, GOODWILL, RUN_TS, checkpoint=False).snapshot.collect()
    assert len(snap) == 1
    r = snap[0]
    assert r["tr_amount"] is None and r["mail_sender"] == "bob"
    assert r["create_time"] == datetime(2017, 1, 1) and r["update_time"] == RUN_TS


def test_replay_follows_arrival_order(spark):
    inc = [
        incoming_row("m1", 1, "K", "P", "alice", 1, Decimal("1")),
        incoming_row("m2", 2, "K", "P", "bob", 2, Decimal("2")),
        incoming_row("m3", 3, "K", "P", "bob", 3, Decimal("3")),
    ]
    st, df = frames(spark, [], inc)
    res = ordered_replay(st, df, df, GOODWILL, RUN_TS, checkpoint=False)
    (r,) = res.snapshot.collect()
    assert r["tr_amount"] == Decimal("2") and r["create_time"] == RUN_TS
    inc[1]["mail_time"] = hours(1)
    inc[2]["mail_time"] = hours(2)
    st, df = frames(spark, [], inc)
    (r,) = ordered_replay(st, df, df, GOODWILL, RUN_TS, checkpoint=False).snapshot.collect()
    assert r["tr_amount"] == Decimal("3")


def test_null_keys_never_match(spark):
    stored = [target_row(None, "P", "alice", 1, Decimal("1"))]
    inc = [incoming_row("m1", 1, "C1", None, "bob", 2, Decimal("2")), incoming_row("m2", 2, "C1", None, "bob", 3, Decimal("3"))]
    st, df = frames(spark, stored, inc)
    res = ordered_replay(st, df, df, GOODWILL, RUN_TS, checkpoint=False)
    assert res.snapshot.count() == 3
    assert sorted(r["action"] for r in res.actions.collect()) == ["insert", "insert"]


def test_latest_per_key_null_date_first_then_highest_row(spark):
    from claimflow.specs import TOTAL_LOSS

    schema = "message_id string, row_idx int, notificationno string, veh_plate_number string, ask_price_start timestamp_ntz"
    mail = "1L arrival_seq", "'s' mail_sender", "timestamp_ntz'2018-01-01' mail_time"
    rows = [
        ("m", 1, "K", "P", datetime(2018, 1, 1)),
        ("m", 2, "K", "P", None),
        ("m", 3, "K", "P", datetime(2018, 1, 3)),
        ("m", 4, "Q", "P", datetime(2018, 1, 3)),
        ("m", 9, "Q", "P", datetime(2018, 1, 3)),
        ("n", 5, "K", "P", datetime(2018, 1, 3)),
        ("m", 6, None, "P", datetime(2018, 1, 1)),
        ("m", 7, None, "P", datetime(2018, 1, 2)),
    ]
    got = latest_per_key(spark.createDataFrame(rows, schema).selectExpr("*", *mail), TOTAL_LOSS).collect()
    assert sorted((r["message_id"], r["notificationno"] or "", r["row_idx"]) for r in got) == [
        ("m", "", 7), ("m", "K", 2), ("m", "Q", 9), ("n", "K", 5),
    ]


def brute_force(stored, messages):
    """Plain loop: messages in arrival order, each row against the table as it stands."""
    table = [dict(r) for r in stored]
    actions = []
    for seq, mid, rows in sorted(messages, key=lambda m: m[0]):
        for r in rows:
            k1, k2 = r["notificationno"], r["insured"]
            matches = [t for t in table if k1 is not None and k2 is not None and t["notificationno"] == k1 and t["insured"] == k2]
            if not matches:
                new = {c: r.get(c) for c in GOODWILL.target_names}
                new["create_time"] = new["update_time"] = RUN_TS
                table.append(new)
                actions.append((mid, k1, k2, "insert"))
                continue
            applied = False
            for t in matches:
                s0, t0, s1, t1 = t["mail_sender"], t["mail_time"], r["mail_sender"], r["mail_time"]
                if None not in (s0, t0, s1, t1) and s0 != s1 and t0 != t1:
                    for c in GOODWILL.target_names:
                        if c not in ("notificationno", "insured", "create_time"):
                            t[c] = r.get(c)
                    t["update_time"] = RUN_TS
                    applied = True
            actions.append((mid, k1, k2, "update" if applied else "skip"))
    return table, actions


def test_replay_equals_brute_force_loop_on_random_histories(spark):
    rng = random.Random(7)
    stored, incoming, expected_rows, expected_actions = [], [], [], []
    for trial in range(300):
        keys = [f"{trial}:A", f"{trial}:B", None]
        st = []
        for k in keys[:2]:
            if rng.random() < 0.5:
                st.append(target_row(k, "P", rng.choice(["a", "b", None]), rng.choice([0, 1, None]), Decimal(f"{rng.randint(0, 9)}.00")))
        msgs = []
        for seq in range(1, rng.randint(1, 6) + 1):
            sender, h = rng.choice(["a", "b", "c", None]), rng.choice([0, 1, 2, None])
            chosen = rng.sample(keys, rng.randint(1, 3))
            rows = [incoming_row(f"t{trial}m{seq}", trial * 10 + seq, k, "P", sender, h, Decimal(f"{rng.randint(0, 9)}.00")) for k in chosen]
            msgs.append((trial * 10 + seq, f"t{trial}m{seq}", rows))
        table, acts = brute_force(st, msgs)
        stored += st
        incoming += [r for m in msgs for r in m[2]]
        expected_rows += table
        expected_actions += acts
    st_df, inc_df = frames(spark, stored, incoming)
    res = ordered_replay(st_df, inc_df, inc_df, GOODWILL, RUN_TS)
    got = sorted(tuple(str(r[c]) for c in GOODWILL.target_names) for r in res.snapshot.collect())
    want = sorted(tuple(str(r[c]) for c in GOODWILL.target_names) for r in expected_rows)
    assert got == want
    got_actions = sorted((r["message_id"], str(r["notificationno"]), str(r["insured"]), r["action"]) for r in res.actions.collect())
    assert got_actions == sorted((a, str(b), str(c), d) for a, b, c, d in expected_actions)
    # One partition, or each key's history cut into chunks of two messages, changes nothing.
    for kwargs in ({"num_partitions": 1}, {"chunk_messages": 2}, {"chunk_messages": 3, "num_partitions": 3}):
        other = ordered_replay(st_df, inc_df, inc_df, GOODWILL, RUN_TS, **kwargs)
        assert sorted(tuple(str(r[c]) for c in GOODWILL.target_names) for r in other.snapshot.collect()) == want
        other_actions = sorted(
            (r["message_id"], str(r["notificationno"]), str(r["insured"]), r["action"]) for r in other.actions.collect()
        )
        assert other_actions == got_actions


def test_single_step_upsert_matches_replay(spark):
    stored = [target_row("K", "P", "alice", 1, Decimal("1")), target_row("L", "P", "bob", 1, Decimal("1"))]
    inc = [incoming_row("m1", 1, "K", "P", "bob", 2, Decimal("2")), incoming_row("m1", 1, "L", "P", "bob", 2, Decimal("2")),
           incoming_row("m1", 1, "N", "P", "bob", 2, Decimal("2"))]
    st, df = frames(spark, stored, inc)
    new_target, actions = guarded_upsert(st, df, GOODWILL, RUN_TS)
    replay = ordered_replay(st, df, df, GOODWILL, RUN_TS, checkpoint=False)
    key = lambda rows: sorted(tuple(str(r[c]) for c in GOODWILL.target_names) for r in rows)
    assert key(new_target.collect()) == key(replay.snapshot.collect())
    assert sorted((r["notificationno"], r["action"]) for r in actions.collect()) == [("K", "update"), ("L", "skip"), ("N", "insert")]


COMPARED = [c for c in GOODWILL.sheet_names if c not in GOODWILL.keys]


def ignored_by_loop(stored, incoming):
    """Plain loop: what each incoming row would have changed in the target rows that kept it out."""
    table, found, older = [dict(r) for r in stored], [], []
    for r in sorted(incoming, key=lambda r: r["arrival_seq"]):
        same = [t for t in table if (t["notificationno"], t["insured"]) == (r["notificationno"], r["insured"])]
        if not same:
            table.append({**r})
        overwritten = []
        for t in same:
            old, new = (t["mail_sender"], t["mail_time"]), (r["mail_sender"], r["mail_time"])
            if None not in old + new and old[0] != new[0] and old[1] != new[1]:
                if new[1] < old[1]:
                    overwritten.append((old[1], old[0]))
                t.update({c: r.get(c) for c in [*COMPARED, "mail_sender", "mail_time"]})
            elif changed := [c for c in COMPARED if t.get(c) != r.get(c)]:
                found.append((r["message_id"], r["notificationno"], *old, *new, changed))
        if overwritten:
            older.append((r["message_id"], r["notificationno"], *max(overwritten)[::-1]))
    return sorted(map(str, found)), sorted(map(str, older))


def test_ignored_and_overwritten_rows_equal_a_plain_loop(spark):
    rng = random.Random(21)
    stored, incoming = [], []
    for k in range(120):
        for _ in range(rng.choice([0, 1, 1, 3])):  # stored rows may share a key
            stored.append(target_row(f"K{k}", "P", rng.choice("abc"), rng.randint(0, 3), Decimal(rng.randint(0, 2))))
        for seq in range(rng.randint(0, 9)):
            r = incoming_row(f"m{k}-{seq}", k * 10 + seq, f"K{k}", "P", rng.choice(["a", "b", None]), rng.choice([0, 1, 2, 3, None]), rng.choice([None, Decimal(0), Decimal(1)]))
            r["discuss_reson"] = rng.choice([None, "x", "X"])
            incoming.append(r)
    expected, expected_older = ignored_by_loop(stored, incoming)
    st, inc = frames(spark, stored, incoming)
    for chunk_messages in (4096, 3):
        steps = ordered_replay(st, inc, inc, GOODWILL, RUN_TS, chunk_messages=chunk_messages).steps
        got = audit.ignored_updates(steps, inc, inc, st, GOODWILL).collect()
        assert sorted(str((r.message_id, r.notificationno, r.kept_sender, r.kept_mail_time, r.ignored_sender, r.ignored_mail_time, r.changed)) for r in got) == expected
        older = audit.older_mail_overwrites(steps, GOODWILL).collect()
        assert sorted(str((r.message_id, r.notificationno, r.old_sender, r.old_mail_time)) for r in older) == expected_older
    assert len(expected) > 50 < len(expected_older)
