"""Raw messages and workbooks built in the test; every name, address and value is made up."""

import io
import zipfile
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText

from claimflow.operators.audit import load_report
from claimflow.sources.workbook import Unreadable, workbook_rows, workbook_rows_of

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx(rows, date1904=False, shared=(), numbers=None):
    """A minimal workbook: ``rows`` is a list of lists of raw <c> XML snippets, ``numbers`` their row numbers."""
    numbers = numbers or range(1, len(rows) + 1)
    sheet_rows = "".join(f'<row r="{i}">{"".join(cells)}</row>' for i, cells in zip(numbers, rows))
    wb_pr = '<workbookPr date1904="1"/>' if date1904 else ""
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">{wb_pr}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    if shared:
        files["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in files.items():
            zf.writestr(name, body)
    return buf.getvalue()


def test_workbook_cells_types_and_padding():
    payload = xlsx(
        [
            ['<c r="A1" t="s"><v>0</v></c>', '<c r="C1" t="inlineStr"><is><t>inline</t></is></c>'],
            [],
            ['<c r="A3"><v>43101.5</v></c>', '<c r="B3" t="b"><v>1</v></c>', '<c r="D3" t="e"><v>#N/A</v></c>'],
        ],
        shared=["shared"],
    )
    mode, rows = workbook_rows_of(payload)
    rows = list(rows)
    assert mode == 0
    assert [r for r, _ in rows] == [0, 1, 2]
    assert all(len(c) == 4 for _, c in rows)
    assert rows[0][1][0] == ("text", None, "shared") and rows[0][1][2] == ("text", None, "inline")
    assert rows[1][1] == [("empty", None, None)] * 4
    assert rows[2][1][0] == ("number", 43101.5, None)
    assert rows[2][1][1] == ("bool", 1.0, None) and rows[2][1][3] == ("error", 42.0, None)


def test_workbook_1904_and_unreadable():
    assert workbook_rows_of(xlsx([['<c r="A1"><v>1</v></c>']], date1904=True))[0] == 1
    assert list(workbook_rows_of(xlsx([]))[1]) == []
    for bad in (b"not a workbook", b"PK\x03\x04garbage", b"\x89PNG\r\n"):
        try:
            workbook_rows_of(bad)
            raise AssertionError("expected Unreadable")
        except Unreadable:
            pass


def message(sender, subject, date, parts):
    msg = MIMEMultipart()
    if sender is not None:
        msg["From"] = sender
    if subject is not None:
        msg["Subject"] = subject
    if date is not None:
        msg["Date"] = date
    msg.attach(MIMEText("see attachment", "plain", "utf-8"))
    for p in parts:
        msg.attach(p)
    return msg.as_bytes()


def named(payload, name, ctype="vnd.openxmlformats-officedocument.spreadsheetml.sheet", content_type_name=True):
    part = MIMEApplication(payload, ctype)
    if content_type_name:
        part.set_param("name", name)
    part.add_header("Content-Disposition", "attachment", filename=name)
    return part


DATE = "Mon, 1 Jan 2018 09:30:00 +0800"
SENDER = "=?gb2312?B?ye7b2sDtxeIwMdfp?= <team01@claims.example.com>"


def goodwill_sheet():
    header = ['<c r="A1" t="inlineStr"><is><t>title</t></is></c>']
    row = [
        '<c r="A2" t="inlineStr"><is><t>sec</t></is></c>',
        '<c r="B2"><v>1</v></c>',
        '<c r="C2"><v>43101.5</v></c>',
        '<c r="D2" t="inlineStr"><is><t>rep</t></is></c>',
        '<c r="E2" t="inlineStr"><is><t> C1 </t></is></c>',
        '<c r="F2" t="inlineStr"><is><t>P1</t></is></c>',
        '<c r="G2"><v>10</v></c>',
        '<c r="H2"><v>9</v></c>',
        '<c r="I2"><v>8</v></c>',
        '<c r="J2" t="inlineStr"><is><t>x</t></is></c>',
        '<c r="K2" t="inlineStr"><is><t>y</t></is></c>',
    ]
    return xlsx([header, row])


def inbox(spark):
    book = goodwill_sheet()
    raws = [
        message(SENDER, "=?gb2312?B?zajI2g==?=", DATE, [named(book, "a.xlsx")]),
        message(SENDER, "Re: =?gb2312?B?zajI2g==?=", DATE, [named(b"\x89PNG", "i.png", "png"), named(book, "b.xlsx")]),
        message(SENDER, "通融", DATE, [named(book, "c.xlsx", content_type_name=False)]),
        message("Stranger <s@example.org>", "通融", DATE, [named(book, "d.xlsx")]),
        message(SENDER, "weekly", DATE, [named(book, "e.xlsx")]),
        message(SENDER, "通融", "Mon, 1 Jan 2018 09:30:00 +0000", [named(book, "f.xlsx")]),
        message(SENDER, "通融 全损", DATE, [named(xlsx([]), "g.xlsx")]),
        message(SENDER, "通融", DATE, [named(book, "h.xlsx")]),
    ]
    rows = [(f"spool/{i:04d}.eml", i, raw) for i, raw in enumerate(raws, start=1)]
    return spark.createDataFrame(rows, "message_id string, arrival_seq long, content binary")


def test_long_sheet_comes_in_several_batches(spark):
    n = 9000
    payload = xlsx([[f'<c r="A{i + 1}"><v>{i}</v></c>'] for i in range(n)])
    rows = workbook_rows(spark.createDataFrame([("m", payload)], "message_id string, payload binary")).collect()
    assert sorted((r.row_idx, r.cells[0].num) for r in rows) == [(i, float(i)) for i in range(n)]


def test_rows_out_of_order_are_sorted():
    payload = xlsx([['<c r="A3"><v>1</v></c>'], ['<c r="A2"><v>2</v></c>']], numbers=[3, 2])
    assert [(r, c[0][1]) for r, c in workbook_rows_of(payload)[1]] == [(0, None), (1, 2.0), (2, 1.0)]
