"""The header-log load against an independent, row-at-a-time model of its rules."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from email.header import decode_header, make_header

import pyarrow.parquet as pq
import pytest

from claimflow.plans import header_log
from claimflow.plans.feed_load import DEFAULT_RUN_TS
from claimflow.specs import GOODWILL, TOTAL_LOSS

DATE_RE = re.compile(
    r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) (\d{2}):(\d{2}):(\d{2}) \+0800"
)
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def m_subject(raw):
    if raw is None:
        return None
    try:
        return str(make_header(decode_header(raw)))
    except (UnicodeError, LookupError, ValueError):
        return None


def m_sender(raw):
    if raw is None:
        return None
    m = re.match(r"=\?[^?]+\?[BbQq]\?[^?]*\?=", raw.lstrip())
    if not m:
        return raw
    try:
        data, cs = decode_header(m.group(0))[0]
        return data.decode(cs)
    except (UnicodeError, LookupError, ValueError):
        return None


def m_time(raw):
    m = DATE_RE.fullmatch(raw or "")
    if not m:
        return None
    try:
        return datetime(int(m[4]), MONTHS.index(m[3]) + 1, int(m[2]), int(m[5]), int(m[6]), int(m[7]))
    except ValueError:
        return None


def strip(s):
    return s.replace(" ", "").replace("\n", "").replace("\t", "").replace("\r", "")


def num_text(x):
    if x == int(x):
        return str(int(x))
    return repr(x)


def serial(d, mode):
    if mode not in (0, 1):
        return None
    lo, hi, epoch = (61, 2958466, datetime(1899, 12, 30)) if mode == 0 else (1, 2957004, datetime(1904, 1, 1))
    if not (lo <= d < hi):
        return None
    days = int(d)
    secs = round((d - days) * 86400.0)
    return epoch + timedelta(days=days, seconds=secs)


def type_row(cells, mode, spec):
    """(values, ok) for one kept row under the written rules."""
    ok = not any(c["kind"] in ("bool", "error") for c in cells)
    vals = {}
    for col in spec.columns:
        if col.pos >= len(cells):
            ok = False
            continue
        c = cells[col.pos]
        kind, num, text = c["kind"], c["num"], c["text"]
        blank = kind == "empty" or (kind == "text" and (text or "") == "")
        v = None
        if col.role == "text":
            v = (text or None) if kind == "text" else (num_text(num) if kind == "number" else None)
        elif col.role == "key":
            if kind == "text":
                v = strip(text) or None
            elif kind != "empty":
                ok = False
        elif col.role in ("date", "required_date"):
            if kind == "number" and serial(num, mode) is not None:
                v = serial(num, mode)
            elif not (blank and col.role == "date"):
                ok = False
        else:
            t = (text or "").strip() if kind == "text" else None
            if kind == "number":
                v = Decimal(repr(num)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            elif kind == "text" and t:
                if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
                    v = Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
                else:
                    ok = False
            elif not (kind == "empty" or kind == "text"):
                ok = False
            if v is not None and abs(v) >= Decimal(10) ** 16:
                ok = False
        vals[col.name] = v
    return vals, ok


def kept(cells, spec):
    cells = cells or []
    if spec.name == "goodwill":
        return len(cells) > 8 and cells[8]["kind"] in ("number", "bool", "error")
    return len(cells) > 10 and cells[10]["kind"] == "text" and strip(cells[10]["text"] or "") == "深圳分公司"


def model(data_dir, spec, stored_table):
    log = {r["message_id"]: r for r in pq.read_table(f"{data_dir}/mail_log.parquet").to_pylist()}
    allow = {r["sender"].lower() for r in pq.read_table(f"{data_dir}/allowlist.parquet").to_pylist()}
    sheets = {}
    for r in pq.read_table(f"{data_dir}/sheet_cells.parquet").to_pylist():
        sheets.setdefault(r["message_id"], {})[r["row_idx"]] = r
    loaded = []
    for mid, r in log.items():
        sender, subject, t = m_sender(r["from_raw"]), m_subject(r["subject_raw"]), m_time(r["date_raw"])
        if sender is None or sender.lower() not in allow or subject is None or t is None:
            continue
        if spec.keyword not in subject or r["attachment_name"] is None:
            continue
        rows = sheets.get(mid, {})
        if not rows or any(x["error"] is not None for x in rows.values()):
            continue
        loaded.append((r["arrival_seq"], mid, sender, t, rows))
    table = [dict(x) for x in pq.read_table(f"{data_dir}/{stored_table}.parquet").to_pylist()]
    imported = failed = 0
    k1, k2 = spec.keys
    for seq, mid, sender, t, rows in sorted(loaded):
        best = {}
        for idx, row in rows.items():
            if idx is None or not kept(row["cells"], spec):
                continue
            vals, ok = type_row(row["cells"], row["datemode"], spec)
            if not ok:
                failed += 1
                continue
            imported += 1
            key = (vals[k1], vals[k2])
            d = vals[spec.order_col]
            rank = (d is None, d or datetime.min, idx)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, vals)
        for (a, b), (_, vals) in best.items():
            vals = dict(vals, mail_sender=sender, mail_time=t)
            matches = [x for x in table if a is not None and b is not None and x[k1] == a and x[k2] == b]
            if not matches:
                table.append(dict(vals, create_time=DEFAULT_RUN_TS, update_time=DEFAULT_RUN_TS))
            for x in matches:
                if None not in (x["mail_sender"], x["mail_time"], sender, t) and x["mail_sender"] != sender and x["mail_time"] != t:
                    x.update({c: v for c, v in vals.items() if c not in spec.keys})
                    x["update_time"] = DEFAULT_RUN_TS
    return table, imported, failed


def as_rows(rows, spec):
    return sorted(tuple(str(r[c]) for c in spec.target_names) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec", [GOODWILL, TOTAL_LOSS], ids=["goodwill", "total_loss"])
def test_load_matches_model(spark, data_root, folder, spec):
    data_dir = f"{data_root}/{folder}"
    table, imported, failed = model(data_dir, spec, "claims_goodwill" if spec is GOODWILL else "claims_total_loss")
    run = header_log.header_log_run(spark, data_dir)
    load = run.load(spec)
    counts = load.counts.groupBy().sum("imported", "failed").first()
    assert (counts["sum(imported)"], counts["sum(failed)"]) == (imported, failed)
    got = load.replay.snapshot.collect()
    assert as_rows(got, spec) == as_rows(table, spec)
    assert all(r["balanced"] for r in load.reconciliation.collect())


def model_ledger(data_dir):
    log = {r["message_id"]: r for r in pq.read_table(f"{data_dir}/mail_log.parquet").to_pylist()}
    allow = {r["sender"].lower() for r in pq.read_table(f"{data_dir}/allowlist.parquet").to_pylist()}
    sheets = {}
    for r in pq.read_table(f"{data_dir}/sheet_cells.parquet").to_pylist():
        sheets.setdefault(r["message_id"], []).append(r)
    out = set()
    for mid, r in log.items():
        sender, subject, t = m_sender(r["from_raw"]), m_subject(r["subject_raw"]), m_time(r["date_raw"])
        if sender is None:
            out.add((mid, None, "bad_message"))
            continue
        if sender.lower() not in allow:
            out.add((mid, None, "refused"))
            continue
        if subject is None or t is None:
            out.add((mid, None, "bad_message"))
            continue
        feeds = [f for f, kw in (("goodwill", GOODWILL.keyword), ("total_loss", TOTAL_LOSS.keyword)) if kw in subject]
        if not feeds:
            out.add((mid, None, "unrouted"))
            continue
        rows = sheets.get(mid, [])
        if r["attachment_name"] is None:
            status = "no_attachment"
        elif any(x["error"] is not None for x in rows):
            status = "unreadable"
        elif not any(x["row_idx"] is not None for x in rows):
            status = "empty_sheet"
        else:
            status = "loaded"
        for f in feeds:
            out.add((mid, f, status))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_matches_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r["message_id"], r["feed"], r["status"]) for r in header_log.header_log_run(spark, data_dir).ledger.collect()}
    assert got == model_ledger(data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_headers_match_model(spark, data_root, folder):
    from claimflow.sources.headers import mail_log_headers
    from claimflow.sources.tables import read_table

    data_dir = f"{data_root}/{folder}"
    log = {r["message_id"]: r for r in pq.read_table(f"{data_dir}/mail_log.parquet").to_pylist()}
    want = {
        mid: (m_sender(r["from_raw"]), m_subject(r["subject_raw"]), m_time(r["date_raw"]), m_subject(r["attachment_name"]))
        for mid, r in log.items()
    }
    got = {
        r["message_id"]: (r["sender"], r["subject"], r["mail_time"], r["attachment_name"])
        for r in mail_log_headers(read_table(spark, data_dir, "mail_log")).collect()
    }
    assert got == want
