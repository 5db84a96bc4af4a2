"""Declarative feed specifications.

A feed is one kind of claim report. Its sheet is positional: header names are never
read, and each target column is bound to a fixed 0-based cell position with a
transform. One generic pipeline serves every feed; only the spec differs.

Column roles:

* ``text``   - text kept as it came ('' becomes NULL); a number becomes its shortest
  decimal text.
* ``key``    - text with every space, tab, CR and LF removed ('' becomes NULL); a
  non-text key rejects the row.
* ``date``   - a day serial converted with the workbook's date system; blank is NULL.
* ``required_date`` - as ``date``, but blank rejects the row.
* ``amount`` - decimal(18,2); numbers round half up, text must be a plain decimal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)

# Audit columns appended to every target row, in table order.
AUDIT_COLUMNS = ("create_time", "update_time", "mail_sender", "mail_time")

# Keyword that routes a message to each feed when it occurs in the decoded subject.
GOODWILL_KEYWORD = "通融"
TOTAL_LOSS_KEYWORD = "全损"

# The branch whose total-loss rows are loaded (cell 10 once whitespace is removed).
TOTAL_LOSS_BRANCH = "深圳分公司"


@dataclass(frozen=True)
class SheetColumn:
    name: str
    pos: int
    role: str  # text | key | date | required_date | amount

    @property
    def spark_type(self) -> T.DataType:
        if self.role in ("date", "required_date"):
            return T.TimestampNTZType()
        if self.role == "amount":
            return AMOUNT_TYPE
        return T.StringType()


@dataclass(frozen=True)
class FeedSpec:
    """Everything that distinguishes one feed from another."""

    name: str
    keyword: str
    columns: tuple[SheetColumn, ...]
    keys: tuple[str, str]
    order_col: str
    label_pos: int
    keep: str  # numeric_cell | branch_equals
    keep_pos: int
    keep_value: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def sheet_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def target_names(self) -> list[str]:
        return self.sheet_names + list(AUDIT_COLUMNS)

    @property
    def target_schema(self) -> T.StructType:
        fields = [T.StructField(c.name, c.spark_type) for c in self.columns]
        fields += [
            T.StructField("create_time", T.TimestampNTZType()),
            T.StructField("update_time", T.TimestampNTZType()),
            T.StructField("mail_sender", T.StringType()),
            T.StructField("mail_time", T.TimestampNTZType()),
        ]
        return T.StructType(fields)

    @property
    def width(self) -> int:
        return max(c.pos for c in self.columns) + 1


def _cols(*spec: tuple[str, str]) -> tuple[SheetColumn, ...]:
    return tuple(SheetColumn(name, pos, role) for pos, (name, role) in enumerate(spec))


# Goodwill (ex-gratia settlement) sheet: 11 positional cells.
GOODWILL = FeedSpec(
    name="goodwill",
    keyword=GOODWILL_KEYWORD,
    columns=_cols(
        ("sectionname", "text"),
        ("serial_no", "text"),
        ("report_date", "required_date"),
        ("reporter", "text"),
        ("notificationno", "key"),
        ("insured", "key"),
        ("before_discuss", "amount"),
        ("after_discuss", "amount"),
        ("tr_amount", "amount"),
        ("bmmc", "text"),
        ("discuss_reson", "text"),
    ),
    keys=("notificationno", "insured"),
    order_col="report_date",
    label_pos=4,
    keep="numeric_cell",
    keep_pos=8,
)

# Total-loss (written-off vehicle) sheet: 43 positional cells.
TOTAL_LOSS = FeedSpec(
    name="total_loss",
    keyword=TOTAL_LOSS_KEYWORD,
    columns=_cols(
        ("notificationtime", "date"),
        ("serial_no", "text"),
        ("branch_name", "text"),
        ("notificationno", "key"),
        ("ask_price_no", "text"),
        ("ask_price_start", "date"),
        ("ask_price_end", "date"),
        ("ask_price_valid", "text"),
        ("ins_branch", "text"),
        ("ins_bmz", "text"),
        ("ck_branch", "text"),
        ("ck_bmz", "text"),
        ("ask_branch", "text"),
        ("veh_usage", "text"),
        ("veh_brand_model", "text"),
        ("veh_plate_number", "key"),
        ("veh_first_registration_date", "date"),
        ("is_insured", "text"),
        ("veh_frame_number", "text"),
        ("veh_serial_number", "text"),
        ("veh_value_new", "amount"),
        ("veh_acc_value", "amount"),
        ("veh_ins_value", "amount"),
        ("all_damage_loss", "amount"),
        ("repair_cost", "amount"),
        ("damage_type", "text"),
        ("m6_all_damage_loss", "amount"),
        ("normal_repair_cost", "amount"),
        ("top_auction_floor", "amount"),
        ("auction_comp", "text"),
        ("is_top", "text"),
        ("is_deduction", "text"),
        ("auction_deduction", "amount"),
        ("commercial_close_date", "date"),
        ("close_deduction_date", "date"),
        ("claim_date", "date"),
        ("audit_date", "date"),
        ("repair_station", "text"),
        ("survey_name", "text"),
        ("audit_name", "text"),
        ("ask_price_status", "text"),
        ("accident_type", "text"),
        ("is_system_start", "text"),
    ),
    keys=("notificationno", "veh_plate_number"),
    order_col="ask_price_start",
    label_pos=4,
    keep="branch_equals",
    keep_pos=10,
    keep_value=TOTAL_LOSS_BRANCH,
)

FEEDS: dict[str, FeedSpec] = {GOODWILL.name: GOODWILL, TOTAL_LOSS.name: TOTAL_LOSS}
