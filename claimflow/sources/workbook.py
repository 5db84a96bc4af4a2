"""Expand the first worksheet of each attached workbook into typed cell rows.

Spark has no spreadsheet source, so each ``.xlsx`` payload is read inside the Python
workers with ``zipfile`` and a streaming XML parse, one workbook per call, in parallel
across messages. A sheet is read twice, row by row: once for its size, once to give its rows out,
so its length does not matter for memory. A payload that does not open fails only its own
message, as one row with ``error`` set.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimflow.sources.tables import CELLS_TYPE

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("datemode", T.IntegerType()),
        T.StructField("cells", CELLS_TYPE),
        T.StructField("error", T.StringType()),
    ]
)

# Excel error values and their numeric codes.
ERROR_CODES = {
    "#NULL!": 0,
    "#DIV/0!": 7,
    "#VALUE!": 15,
    "#REF!": 23,
    "#NAME?": 29,
    "#NUM!": 36,
    "#N/A": 42,
    "#GETTING_DATA": 43,
}

NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class Unreadable(Exception):
    pass


def _q(tag: str) -> str:
    return f"{{{NS_MAIN}}}{tag}"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _find(zf: zipfile.ZipFile, name: str) -> str | None:
    lower = {n.lower(): n for n in zf.namelist()}
    return lower.get(name.lower())


def _si_text(si) -> str:
    """Text of a shared or inline string: plain, or rich text runs, without phonetic runs."""
    parts = []
    t = si.find(_q("t"))
    if t is not None:
        parts.append(t.text or "")
    for r in si.findall(_q("r")):
        rt = r.find(_q("t"))
        if rt is not None:
            parts.append(rt.text or "")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile) -> tuple[str, int]:
    wb_name = _find(zf, "xl/workbook.xml")
    if wb_name is None:
        raise Unreadable("no workbook part")
    wb = ET.fromstring(zf.read(wb_name))
    pr = wb.find(_q("workbookPr"))
    datemode = 1 if pr is not None and pr.get("date1904", "").lower() in ("1", "true") else 0
    sheets = wb.find(_q("sheets"))
    if sheets is None or len(sheets) == 0:
        raise Unreadable("workbook has no sheets")
    rid = sheets[0].get(f"{{{NS_REL}}}id")
    rels_name = _find(zf, "xl/_rels/workbook.xml.rels")
    target = None
    if rels_name is not None and rid is not None:
        for rel in ET.fromstring(zf.read(rels_name)).findall(f"{{{NS_PKG_REL}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    found = _find(zf, path)
    if found is None:
        raise Unreadable(f"missing sheet part {path}")
    return found, datemode


def _elements(zf: zipfile.ZipFile, name: str, tag: str):
    """Every element of one kind in a part, dropped from memory after use."""
    with zf.open(name) as part:
        parents = []
        for event, element in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == _q(tag):
                yield element
                if parents:
                    parents[-1].remove(element)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = _find(zf, "xl/sharedStrings.xml")
    return [] if name is None else [_si_text(si) for si in _elements(zf, name, "si")]


def _cell_value(c, shared: list[str]):
    """(kind, num, text) of one <c> element."""
    t = c.get("t", "n")
    v = c.find(_q("v"))
    vtext = v.text if v is not None else None
    if t == "inlineStr":
        is_ = c.find(_q("is"))
        return ("text", None, _si_text(is_)) if is_ is not None else ("empty", None, None)
    if vtext is None:
        return ("empty", None, None)
    if t == "s":
        return ("text", None, shared[int(vtext)])
    if t in ("str", "d"):
        return ("text", None, vtext)
    if t == "b":
        return ("bool", float(int(vtext)), None)
    if t == "e":
        return ("error", float(ERROR_CODES.get(vtext.strip(), 42)), None)
    return ("number", float(vtext), None)


def _sheet_rows(zf: zipfile.ZipFile, path: str, shared: list[str]):
    """(row index, {column: cell}) of each row of a sheet part, without empty cells."""
    following = 0
    for row in _elements(zf, path, "row"):
        index = int(row.get("r")) - 1 if row.get("r") else following
        following, column, cells = index + 1, 0, {}
        for c in row.findall(_q("c")):
            ref = _REF.match(c.get("r") or "")
            column = _col_index(ref.group(1)) if ref else column
            value = _cell_value(c, shared)
            if value[0] != "empty":
                cells[column] = value
            column += 1
        yield index, cells


def workbook_rows_of(payload: bytes):
    """(datemode, rows) of the first worksheet; raises :class:`Unreadable`.

    ``rows`` yields (row_idx, cells) up to the last row that holds something, each as wide as the
    widest. The whole sheet has been read once by then, so a damaged one yields no rows at all.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(payload))
    except (zipfile.BadZipFile, ValueError, OSError) as exc:
        raise Unreadable("not a workbook") from exc
    path, datemode = _first_sheet_path(zf)
    shared = _shared_strings(zf)
    width, last, before, in_order = 0, -1, -1, True
    for index, cells in _sheet_rows(zf, path, shared):
        in_order &= index > before
        before = index
        if cells:
            width, last = max(width, max(cells) + 1), max(last, index)
    return datemode, _padded(_sheet_rows(zf, path, shared) if in_order else _merged(_sheet_rows(zf, path, shared)), width, last)


def _merged(rows):
    """Rows in order, for the rare sheet whose part holds them out of order or in pieces."""
    grid: dict[int, dict] = {}
    for index, cells in rows:
        grid.setdefault(index, {}).update(cells)
    return sorted(grid.items())


def _padded(rows, width: int, last: int):
    empty = ("empty", None, None)
    following = 0
    for index, cells in rows:
        if index > last:
            break
        for blank in range(following, index):
            yield blank, [empty] * width
        yield index, [cells.get(column, empty) for column in range(width)]
        following = index + 1


_CELL_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("num", pa.float64()), ("text", pa.string())]))
_ROWS_ARROW = pa.schema(
    [
        ("message_id", pa.string()),
        ("row_idx", pa.int32()),
        ("datemode", pa.int32()),
        ("cells", _CELL_ARROW),
        ("error", pa.string()),
    ]
)
FLUSH_ROWS = 4096


def _expand(batches):
    out = {k: [] for k in ("message_id", "row_idx", "datemode", "cells", "error")}

    def flush():
        batch = pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in _ROWS_ARROW], schema=_ROWS_ARROW)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        ids = batch.column("message_id").to_pylist()
        payloads = batch.column("payload").to_pylist()
        for mid, payload in zip(ids, payloads):
            try:
                datemode, rows = workbook_rows_of(payload or b"")
            except Exception as exc:
                reason = str(exc) if isinstance(exc, Unreadable) else "not a workbook"
                for k, v in (("message_id", mid), ("row_idx", None), ("datemode", None), ("cells", None), ("error", f"unreadable: {reason}")):
                    out[k].append(v)
                continue
            for r, cells in rows:
                out["message_id"].append(mid)
                out["row_idx"].append(r)
                out["datemode"].append(datemode)
                out["cells"].append([{"kind": k, "num": n, "text": t} for k, n, t in cells])
                out["error"].append(None)
                if len(out["message_id"]) >= FLUSH_ROWS:
                    yield flush()
    if out["message_id"]:
        yield flush()


def _expand_raw(batches):
    """Parse each raw message, take its attachment and expand it, all inside the worker."""
    from claimflow.sources.mime import first_named_part

    import email
    from email import policy

    def attachments():
        for batch in batches:
            ids = batch.column("message_id").to_pylist()
            contents = batch.column("content").to_pylist()
            payloads = []
            for content in contents:
                try:
                    found = first_named_part(email.message_from_bytes(content or b"", policy=policy.compat32))
                except Exception:
                    found = None
                payloads.append(None if found is None else found[1])
            yield pa.RecordBatch.from_pydict({"message_id": pa.array(ids, pa.string()), "payload": pa.array(payloads, pa.binary())})

    yield from _expand(attachments())


def workbook_rows_from_raw(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Workbook rows straight from raw messages; the attachment bytes never become a column.

    Pass only the messages whose workbook is wanted (admitted, routed, with an attachment).
    """
    spark = raw.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return raw.select("message_id", "content").repartition(n, "message_id").mapInArrow(_expand_raw, ROWS_SCHEMA)


def workbook_rows(attachments: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """message_id, row_idx, datemode, cells, error for each attachment's first sheet.

    Attachments are spread over tasks by message before parsing, so workbooks are read
    in parallel; each task streams its rows out in bounded Arrow batches.
    """
    spark = attachments.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return attachments.select("message_id", "payload").repartition(n, "message_id").mapInArrow(_expand, ROWS_SCHEMA)
