from collections import Counter

from claimflow.operators.audit import reject_reasons
from claimflow.plans.header_log import header_log_run


def test_reason_counts_add_up_to_the_rejects(spark, data_root):
    rejects = header_log_run(spark, f"{data_root}/odd").rejects().collect()
    want_rows = Counter()
    want_msgs: dict = {}
    for r in rejects:
        for reason in r["errors"]:
            want_rows[(r["feed"], reason)] += 1
            want_msgs.setdefault((r["feed"], reason), set()).add(r["message_id"])
    df = reject_reasons(spark.createDataFrame(rejects, schema="message_id string, feed string, row_idx int, label string, errors array<string>"))
    got = {(r["feed"], r["reason"]): (r["rows"], r["messages"], r["column"]) for r in df.collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want_rows)
    assert {k: v[1] for k, v in got.items()} == {k: len(v) for k, v in want_msgs.items()}
    assert all(col is None or reason.startswith(col + ": ") for (_, reason), (_, _, col) in got.items())
