"""Row filter, positional projection, lineage stamp and quarantine for one feed.

All of it is one generated ``select`` over the cell array, so a feed's rows are typed
in a single whole-stage-codegen pass with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.scalars import cell_coerce, shortest_decimal_text, strip_whitespace
from claimflow.specs import FeedSpec


def cell(pos: int) -> Column:
    """Cell ``pos`` of the row, NULL when the sheet is narrower (never raises)."""
    return F.get(F.col("cells"), pos)


def keep_predicate(spec: FeedSpec) -> Column:
    """The feed's row filter. Rows it drops are neither staged nor rejected."""
    c = cell(spec.keep_pos)
    if spec.keep == "numeric_cell":
        return F.coalesce(c["kind"].isin("number", "bool", "error"), F.lit(False))
    if spec.keep == "branch_equals":
        return F.coalesce((c["kind"] == "text") & (strip_whitespace(c["text"]) == spec.keep_value), F.lit(False))
    raise ValueError(f"unknown row filter {spec.keep!r}")


def branch_filter(rows: DataFrame, pos: int, value: str) -> DataFrame:
    """Keep rows whose text cell ``pos``, with whitespace removed, equals ``value``."""
    c = cell(pos)
    return rows.filter(F.coalesce((c["kind"] == "text") & (strip_whitespace(c["text"]) == value), F.lit(False)))


def numeric_cell_filter(rows: DataFrame, pos: int) -> DataFrame:
    """Keep rows whose cell ``pos`` exists and has a numeric type (number, bool or error)."""
    return rows.filter(F.coalesce(cell(pos)["kind"].isin("number", "bool", "error"), F.lit(False)))


def _c(pos: int) -> str:
    return f"_cell{pos}"


def typed_select(rows: DataFrame, spec: FeedSpec, passthrough: list[str]) -> DataFrame:
    """Type every row for ``spec`` in three narrow projections.

    Output: <passthrough>, kept, <sheet columns>, label, errors. Typed values, label and
    errors are set on kept rows only.

    The work is staged so that every projection stays within whole-stage codegen limits
    (generated method size and field count) even with 43 columns: cells are pulled out
    once and numbers are rendered as text once per row, values are typed from those, and
    the reasons are read off the typed values plus a few flags.
    """
    kept = keep_predicate(spec)
    is_text_pos = [False] * (spec.width)
    for c in spec.columns:
        if c.role == "text":
            is_text_pos[c.pos] = True
    is_text_pos[spec.label_pos] = True
    text_mask = F.array(*[F.lit(b) for b in is_text_pos])
    num_text = F.transform(
        F.when(kept, F.col("cells")),
        lambda x, i: F.when(
            (x["kind"] == "number") & F.coalesce(F.get(text_mask, i), F.lit(False)), shortest_decimal_text(x["num"])
        ),
    )
    kinds = F.col("cells")["kind"]
    positions = sorted({c.pos for c in spec.columns} | {spec.label_pos})
    stage1 = rows.select(
        *passthrough,
        "datemode",
        kept.alias("kept"),
        (F.array_contains(kinds, "bool") | F.array_contains(kinds, "error")).alias("_bad_kind"),
        F.coalesce(F.size("cells"), F.lit(0)).alias("_width"),
        num_text.alias("_numtext"),
        *[cell(p).alias(_c(p)) for p in positions],
    )

    def value(col) -> Column:
        c = F.col(_c(col.pos))
        kind, text = c["kind"], c["text"]
        if col.role == "text":
            v = F.when(kind == "text", F.nullif(text, F.lit(""))).when(
                kind == "number", F.get(F.col("_numtext"), col.pos)
            )
        else:
            v = cell_coerce(c, col.role, F.col("datemode"))
        return F.when(F.col("kept"), v.cast(col.spark_type)).alias(col.name)

    def flag(col) -> Column | None:
        """What the reason check needs besides the value: blankness or a bad key type."""
        c = F.col(_c(col.pos))
        kind, text = c["kind"], c["text"]
        if col.role == "key":
            return (~kind.isin("text", "empty")).alias(f"_flag{col.pos}")
        if col.role == "date":
            return ((kind == "empty") | ((kind == "text") & (F.coalesce(text, F.lit("")) == ""))).alias(f"_flag{col.pos}")
        if col.role == "amount":
            trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
            return ((kind == "empty") | ((kind == "text") & (F.coalesce(trimmed, F.lit("")) == ""))).alias(
                f"_flag{col.pos}"
            )
        return None

    lc = F.col(_c(spec.label_pos))
    label = (
        F.when(lc["kind"] == "text", strip_whitespace(F.coalesce(lc["text"], F.lit(""))))
        .when(lc["kind"] == "number", F.get(F.col("_numtext"), spec.label_pos))
        .when(lc["kind"].isin("bool", "error"), shortest_decimal_text(lc["num"]))
        .otherwise(F.lit(""))
    )
    flags = [f for f in (flag(c) for c in spec.columns) if f is not None]
    stage2 = stage1.select(
        *passthrough,
        "kept",
        "_bad_kind",
        "_width",
        *[value(col) for col in spec.columns],
        *flags,
        F.when(F.col("kept"), label).alias("label"),
    )

    def reason(col) -> Column:
        v = F.col(col.name)
        missing = F.when(F.col("_width") <= col.pos, F.lit(f"{col.name}: cell missing from the sheet"))
        if col.role == "text":
            return missing
        flag_col = F.col(f"_flag{col.pos}")
        if col.role == "key":
            bad = F.when(flag_col, F.lit(f"{col.name}: key cell is not text"))
        elif col.role == "date":
            bad = F.when(~flag_col & v.isNull(), F.lit(f"{col.name}: not a valid date serial"))
        elif col.role == "required_date":
            bad = F.when(v.isNull(), F.lit(f"{col.name}: missing or invalid date serial"))
        else:
            bad = F.when(~flag_col & v.isNull(), F.lit(f"{col.name}: not a decimal(18,2) amount"))
        return F.coalesce(missing, bad)

    errors = F.array_compact(
        F.array(F.when(F.col("_bad_kind"), F.lit("row has a boolean or error cell")), *[reason(c) for c in spec.columns])
    )
    return stage2.select(
        *passthrough,
        "kept",
        *spec.sheet_names,
        "label",
        F.when(F.col("kept"), errors).otherwise(F.array().cast("array<string>")).alias("errors"),
    )


def project_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Type the kept rows of one feed and attach the quarantine verdict.

    Input: message_id, arrival_seq, row_idx, datemode, cells, mail_sender, mail_time.
    Output: message_id, arrival_seq, row_idx, <sheet columns>, mail_sender, mail_time,
    label, errors.
    """
    ids = ["message_id", "arrival_seq", "row_idx", "mail_sender", "mail_time"]
    typed = typed_select(rows, spec, ids).filter("kept")
    return typed.select(
        "message_id", "arrival_seq", "row_idx", *spec.sheet_names, "mail_sender", "mail_time", "label", "errors"
    )


def row_quarantine(typed: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into (accepted, rejects). A row is in exactly one of them."""
    accepted = typed.filter(F.size("errors") == 0).drop("label", "errors")
    rejects = typed.filter(F.size("errors") > 0).select(
        "message_id", "arrival_seq", "row_idx", "label", "errors"
    )
    return accepted, rejects


def lineage_stamp(rows: DataFrame, run_ts) -> DataFrame:
    """Append the audit columns of a freshly written row: create and update time = run_ts."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return rows.withColumns({"create_time": ts, "update_time": ts})
