import os

import pyarrow.parquet as pq
from claimflow.sources.tables import STORED_TABLE, read_table
from claimflow.specs import FEEDS


def rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_header_log_stream_does_not_depend_on_file_times(spark, data_root, scratch):
    from claimflow.plans.header_log import header_log_run
    from claimflow.streaming.ingest import header_log_stream_load

    data_dir = f"{data_root}/odd"
    log = pq.read_table(f"{data_dir}/mail_log.parquet").sort_by("arrival_seq")
    drop = os.path.join(scratch, "log")
    os.makedirs(drop)
    n = log.num_rows
    # Later mail lies in older files, and the last file repeats some rows of the first.
    for i, chunk in enumerate([log.slice(0, n // 2), log.slice(n // 2), log.slice(0, 3)]):
        path = os.path.join(drop, f"part-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 - i * 1000,) * 2)
    allow = read_table(spark, data_dir, "allowlist")
    stored = {name: read_table(spark, data_dir, t) for name, t in STORED_TABLE.items()}
    sheets = read_table(spark, data_dir, "sheet_cells")
    out = os.path.join(scratch, "out")
    targets = header_log_stream_load(spark, drop, sheets, allow, stored, out)
    batch = header_log_run(spark, data_dir)
    cols = ["message_id", "feed", "imported", "failed", "merged"]
    assert rows(targets.table("counts"), cols) == rows(batch.counts(), cols)
    for feed, spec in FEEDS.items():
        assert rows(targets.current(feed), spec.target_names) == rows(batch.load(spec).replay.snapshot, spec.target_names)

    # A later run that only brings repeats changes nothing.
    pq.write_table(log.slice(2, 5), os.path.join(drop, "part-3.parquet"))
    again = header_log_stream_load(spark, drop, sheets, allow, stored, out)
    assert rows(again.table("counts"), cols) == rows(batch.counts(), cols)


def test_stopped_and_restarted_load_equals_one_run(spark, data_root):
    from claimflow.plans.header_log import header_log_run
    from claimflow.plans.streams import goodwill_after_restart

    data_dir = f"{data_root}/odd"
    restarted = goodwill_after_restart(spark, data_dir)
    once = header_log_run(spark, data_dir).load(FEEDS["goodwill"]).replay.snapshot
    cols = FEEDS["goodwill"].target_names
    assert rows(restarted, cols) == rows(once, cols)
