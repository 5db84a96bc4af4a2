from datetime import datetime
from decimal import Decimal

from claimflow.operators.rows import project_rows, row_quarantine
from claimflow.sources.tables import CELLS_TYPE
from claimflow.specs import GOODWILL, TOTAL_LOSS
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("datemode", T.IntegerType()),
        T.StructField("cells", CELLS_TYPE),
        T.StructField("mail_sender", T.StringType()),
        T.StructField("mail_time", T.TimestampNTZType()),
    ]
)


def t(s):
    return ("text", None, s)


def n(x):
    return ("number", float(x), None)


E = ("empty", None, None)


def goodwill_cells(amount=n(100), key=t(" C1 "), date=n(43101.5), insured=t("P\t1"), before=n(1.005)):
    return [t("sec"), n(7), date, t("rep"), key, insured, before, t(" 12 "), amount, E, t("why")]


def rows_df(spark, cell_lists, datemode=0):
    data = [("m", 1, i, datemode, c, "alice", datetime(2018, 1, 1)) for i, c in enumerate(cell_lists)]
    return spark.createDataFrame(data, ROW_SCHEMA)


def test_numeric_cell_filter_keeps_numeric_types_only(spark):
    amounts = [n(100), n(0), n(-5), t("100"), E, t("金额")]
    typed = project_rows(rows_df(spark, [goodwill_cells(amount=a) for a in amounts]), GOODWILL)
    assert sorted(r["row_idx"] for r in typed.collect()) == [0, 1, 2]


def test_goodwill_typing(spark):
    typed = project_rows(rows_df(spark, [goodwill_cells()]), GOODWILL)
    accepted, rejects = row_quarantine(typed, GOODWILL)
    assert rejects.count() == 0
    r = accepted.first()
    assert r["notificationno"] == "C1" and r["insured"] == "P1"
    assert r["serial_no"] == "7"
    assert r["report_date"] == datetime(2018, 1, 1, 12)
    assert r["before_discuss"] == Decimal("1.01") and r["after_discuss"] == Decimal("12.00")
    assert r["bmmc"] is None and r["discuss_reson"] == "why"


def test_rejects_carry_label_and_reasons(spark):
    cells = [
        goodwill_cells(key=n(12345678)),
        goodwill_cells(date=E),
        goodwill_cells(date=n(60)),
        goodwill_cells(amount=("bool", 1.0, None)),
        goodwill_cells(before=t("1,200")),
        goodwill_cells()[:9],
        goodwill_cells(key=t(" \t")),
    ]
    typed = project_rows(rows_df(spark, cells), GOODWILL)
    accepted, rejects = row_quarantine(typed, GOODWILL)
    got = {r["row_idx"]: r for r in rejects.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5]
    assert got[0]["label"] == "12345678"
    assert all(len(r["errors"]) >= 1 for r in got.values())
    blank_key = accepted.first()
    assert blank_key["row_idx"] == 6 and blank_key["notificationno"] is None


def total_loss_cells(branch=t("深圳分公司"), start=n(43101)):
    cells = [t(f"v{i}") for i in range(43)]
    for c in TOTAL_LOSS.columns:
        if c.role == "date":
            cells[c.pos] = E
        if c.role == "amount":
            cells[c.pos] = n(1)
    cells[3], cells[15], cells[5], cells[10] = t("C1"), t("粤B1"), start, branch
    return cells


def test_branch_filter_strips_before_comparing_and_stores_raw(spark):
    branches = [t("深圳 分公司"), t("北京分公司"), t("深圳\n分公司"), t("深圳　分公司"), E, n(1)]
    typed = project_rows(rows_df(spark, [total_loss_cells(branch=b) for b in branches]), TOTAL_LOSS)
    got = {r["row_idx"]: r["ck_branch"] for r in typed.collect()}
    assert got == {0: "深圳 分公司", 2: "深圳\n分公司"}


def test_total_loss_blank_dates_are_null(spark):
    typed = project_rows(rows_df(spark, [total_loss_cells(start=E)]), TOTAL_LOSS)
    accepted, rejects = row_quarantine(typed, TOTAL_LOSS)
    assert rejects.count() == 0
    assert accepted.first()["ask_price_start"] is None


def _sheet(spark, n=6):
    rows = [("m1", i, 0, [("text", None, f"c{i}")], None) for i in range(n)]
    return spark.createDataFrame(rows, "message_id string, row_idx int, datemode int, cells array<struct<kind: string, num: double, text: string>>, error string")


def test_rows_that_occur_once_are_not_shuffled(spark):
    from claimflow.plans.feed_load import distinct_sheet_rows

    once = distinct_sheet_rows(_sheet(spark))
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    twice = distinct_sheet_rows(_sheet(spark).unionByName(_sheet(spark, 3)))
    assert sorted(r.row_idx for r in once.collect()) == sorted(r.row_idx for r in twice.collect()) == list(range(6))


def test_sheet_rows_are_not_gathered_by_message(spark):
    from datetime import datetime

    from claimflow.plans.feed_load import typed_rows
    from claimflow.specs import GOODWILL

    loaded = spark.createDataFrame([("m1", 1, "a", datetime(2020, 1, 1))], "message_id string, arrival_seq long, mail_sender string, mail_time timestamp_ntz")
    typed = typed_rows(loaded, _sheet(spark), GOODWILL)
    assert "hashpartitioning" not in typed._jdf.queryExecution().executedPlan().toString()
    assert typed.count() == 6


def test_cells_are_read_once(spark):
    """Also if sheet rows are repeated."""
    from datetime import datetime

    from claimflow.plans.feed_load import typed_rows
    from claimflow.specs import GOODWILL

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    sheet = _sheet(spark).unionByName(_sheet(spark, 3))
    loaded = spark.createDataFrame([("m1", 1, "a", datetime(2020, 1, 1))], "message_id string, arrival_seq long, mail_sender string, mail_time timestamp_ntz")
    typed = typed_rows(loaded, sheet.mapInArrow(counted, sheet.schema), GOODWILL)
    assert sorted(r.row_idx for r in typed.collect()) == list(range(6))
    assert read.value == 9
