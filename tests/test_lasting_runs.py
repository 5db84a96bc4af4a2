"""Batch runs that continue from each other's tables."""

from pyspark.sql import functions as F

from claimflow.plans import header_log, lasting
from claimflow.sinks import snapshots
from claimflow.sources.headers import mail_log_headers
from claimflow.sources.tables import STORED_TABLE, read_table


def test_refused_mail_loads_once_its_sender_is_listed(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = lasting.refused_then_listed(spark, data_dir).collect()
    runs = {n: {r.message_id for r in got if r.run == n} for n in (1, 2)}
    assert runs[1] and runs[2] and not runs[1] & runs[2]
    counts = header_log.header_log_run(spark, data_dir).counts().collect()
    assert {(r.message_id, r.feed) for r in got} == {(r.message_id, r.feed) for r in counts}


def test_a_run_without_new_mail_changes_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    messages = mail_log_headers(read_table(spark, data_dir, "mail_log")).checkpoint()
    args = (read_table(spark, data_dir, "sheet_cells"), read_table(spark, data_dir, "allowlist"))
    initial = {name: read_table(spark, data_dir, table) for name, table in STORED_TABLE.items()}
    middle = messages.approxQuantile("arrival_seq", [0.5], 0.0)[0]
    for part in (messages.filter(F.col("arrival_seq") <= middle), messages):
        assert lasting.load_waiting_mail(spark, part, *args, initial, scratch) is not None
    assert lasting.load_waiting_mail(spark, messages, *args, initial, scratch) is None
    once = header_log.header_log_run(spark, data_dir)
    for name in STORED_TABLE:
        two = snapshots.target_read(spark, f"{scratch}/{name}/target", 2)
        assert two.exceptAll(once.load(header_log.FEEDS[name]).replay.snapshot.select(two.columns)).isEmpty()
