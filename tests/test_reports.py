"""Reports and published tables over the small table set with repeats and nulls."""

from collections import Counter, defaultdict

from claimflow.plans import header_log
from claimflow.specs import FEEDS, GOODWILL


def test_columns_of_the_written_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    for job, feed in ((header_log.goodwill_staging, "goodwill"), (header_log.total_loss_staging, "total_loss")):
        spec = FEEDS[feed]
        assert job(spark, data_dir).columns == ["message_id", "row_idx", *spec.sheet_names, "mail_sender", "mail_time"]
    assert header_log.goodwill_rejects(spark, data_dir).columns == ["message_id", "row_idx", "label", "errors"]
    assert header_log.disposition_ledger(spark, data_dir).columns == ["message_id", "feed", "status", "consumed", "reply"]


def test_a_goodwill_load_leaves_total_loss_mail_alone(spark, data_root):
    run = header_log.header_log_run(spark, f"{data_root}/odd")
    run.commit(specs=(GOODWILL,))
    ledger = spark.read.parquet(f"{run.run_dir}/ledger").collect()
    feeds = defaultdict(set)
    for r in run.ledger.collect():
        feeds[r.message_id].add(r.feed)
    assert {r.feed for r in ledger} == {None, "goodwill"}
    assert all(not r.consumed for r in ledger if "total_loss" in feeds[r.message_id])
    assert any(r.consumed for r in ledger)
    assert {r.feed for r in spark.read.parquet(f"{run.run_dir}/outbox").collect()} == {"goodwill"}


def test_unreadable_replies_name_mail_and_file(spark, data_root):
    run = header_log.header_log_run(spark, f"{data_root}/odd")
    want = {(r.message_id, r.feed) for r in run.ledger.filter("status = 'unreadable'").collect()}
    mail = {r.message_id: r for r in run.messages.collect()}
    got = header_log.unreadable_replies(spark, f"{data_root}/odd").collect()
    assert want and {(r.message_id, r.feed) for r in got} == want
    for r in got:
        m = mail[r.message_id]
        time = m.mail_time.strftime("%a, %d %b %Y %H:%M:%S +0800")
        assert r.body == f"邮件数据处理失败\r\n{m.sender}---{time}---{m.attachment_name or ''}---打开附件失败"


def test_overview_and_history_agree_with_the_final_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    run = header_log.header_log_run(spark, data_dir)
    final = {feed: run.load(spec).replay.snapshot.collect() for feed, spec in FEEDS.items()}
    overview = {r.notificationno: r for r in header_log.claim_overview(spark, data_dir).collect()}
    for feed, amount, count in (("goodwill", "tr_amount", "goodwill_rows"), ("total_loss", "all_damage_loss", "total_loss_rows")):
        counts = Counter(r.notificationno for r in final[feed])
        sums = defaultdict(lambda: None)
        for r in final[feed]:
            if r[amount] is not None:
                sums[r.notificationno] = (sums[r.notificationno] or 0) + r[amount]
        assert {n: (r[count], r[amount]) for n, r in overview.items()} == {n: (counts[n], sums[n]) for n in overview}

    history = defaultdict(list)
    for r in header_log.key_history(spark, data_dir).collect():
        history[r.feed, r.notificationno, r.key2].append(r)
    for feed, spec in FEEDS.items():
        k1, k2 = spec.keys
        keys = {(feed, r[k1], r[k2]) for r in final[feed] if r[k1] is not None and r[k2] is not None}
        assert keys == {k for k in history if k[0] == feed}
        writers = {(r[k1], r[k2]): (r.mail_sender, r.mail_time) for r in final[feed]}
        for key in keys:
            current = [r for r in history[key] if r.current]
            assert current and len({r.step for r in current}) == 1
            if len(history[key]) == len({r.step for r in history[key]}):
                assert (current[0].mail_sender, current[0].mail_time) == writers[key[1:]]
            assert {r.step for r in history[key]} - {0} == set(range(1, max(r.step for r in history[key]) + 1))
