import pyarrow.parquet as pq
import pytest

from claimflow.plans.header_log import header_log_run
from claimflow.plans.single_report import ReportNotLoadable, single_report_load
from claimflow.sources.tables import read_table
from claimflow.specs import GOODWILL


def test_one_report_matches_its_row_in_the_full_load(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    run = header_log_run(spark, data_dir)
    first = run.load(GOODWILL).loaded.orderBy("arrival_seq").first()["message_id"]
    got = single_report_load(
        spark,
        read_table(spark, data_dir, "mail_log"),
        read_table(spark, data_dir, "sheet_cells"),
        read_table(spark, data_dir, "claims_goodwill"),
        "goodwill",
        first,
        scratch,
    ).collect()
    # The first loaded message sees the stored table exactly as the full run does.
    want = run.counts((GOODWILL,)).filter(f"message_id = '{first}'").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_unreadable_report_changes_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    bad = next(
        r["message_id"] for r in pq.read_table(f"{data_dir}/sheet_cells.parquet").to_pylist() if r["error"] is not None
    )
    with pytest.raises(ReportNotLoadable):
        single_report_load(
            spark,
            read_table(spark, data_dir, "mail_log"),
            read_table(spark, data_dir, "sheet_cells"),
            read_table(spark, data_dir, "claims_goodwill"),
            "goodwill",
            bad,
            scratch,
        )
    import os

    assert os.listdir(scratch) == []
