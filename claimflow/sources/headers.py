"""Mail header decoding: RFC 2047 encoded words, sender, subject and send time.

Decoding charsets named inside encoded words (gb2312, utf-8, ...) needs Python's codecs,
so this is the one header step that runs in Python workers, as an Arrow-batched pandas
UDF over one row per message. Parsing the Date header stays a JVM expression.
"""

from __future__ import annotations

import base64
import binascii
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.scalars import mail_time_parse

ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?=")
_Q_HEX = re.compile(rb"=([0-9A-Fa-f]{2})")


class Undecodable(ValueError):
    pass


def _word_bytes(encoding: str, payload: str) -> bytes:
    if encoding in "Bb":
        data = payload.encode("ascii")
        data += b"=" * (-len(data) % 4)
        try:
            return base64.b64decode(data, validate=True)
        except (binascii.Error, ValueError) as exc:
            raise Undecodable(str(exc)) from exc
    raw = payload.replace("_", " ").encode("ascii", "strict")
    return _Q_HEX.sub(lambda m: bytes([int(m.group(1), 16)]), raw)


def _decode_bytes(data: bytes, charset: str) -> str:
    charset = charset.split("*", 1)[0].strip().lower()
    try:
        return data.decode(charset)
    except (LookupError, UnicodeDecodeError) as exc:
        raise Undecodable(str(exc)) from exc


def decode_words(raw: str) -> str:
    """Decode every encoded word and join it with the plain parts (RFC 2047).

    White space between two adjacent encoded words is dropped, and adjacent words in the
    same charset are decoded together, so a character split across words survives.
    Raises :class:`Undecodable` for a bad charset, payload or byte sequence.
    """
    pieces: list[tuple[str | None, object]] = []  # (charset, bytes) or (None, text)
    pos = 0
    for m in ENCODED_WORD.finditer(raw):
        plain = raw[pos : m.start()]
        if plain and not (plain.isspace() and pieces and pieces[-1][0] is not None):
            pieces.append((None, plain))
        charset = m.group(1)
        data = _word_bytes(m.group(2), m.group(3))
        if pieces and pieces[-1][0] is not None and pieces[-1][0].lower() == charset.lower():
            pieces[-1] = (pieces[-1][0], pieces[-1][1] + data)
        else:
            pieces.append((charset, data))
        pos = m.end()
    if raw[pos:]:
        pieces.append((None, raw[pos:]))
    return "".join(p if cs is None else _decode_bytes(p, cs) for cs, p in pieces)


def decode_sender(raw: str) -> str:
    """The sender as the allow-list knows it.

    When the From text begins with an encoded word, the decoded text of that first word
    alone (the display name); otherwise the whole From text, address included.
    """
    m = ENCODED_WORD.match(raw.lstrip())
    if m is None:
        return raw
    return _decode_bytes(_word_bytes(m.group(2), m.group(3)), m.group(1))


def _safe(fn, value):
    if value is None:
        return None
    try:
        return fn(value)
    except Undecodable:
        return None


DECODED_TYPE = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("attachment_name", T.StringType()),
    ]
)


@F.pandas_udf(DECODED_TYPE)
def decode_header_columns(from_raw: pd.Series, subject_raw: pd.Series, name_raw: pd.Series) -> pd.DataFrame:
    def clean(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else v

    return pd.DataFrame(
        {
            "sender": [_safe(decode_sender, clean(v)) for v in from_raw],
            "subject": [_safe(decode_words, clean(v)) for v in subject_raw],
            "attachment_name": [_safe(decode_words, clean(v)) for v in name_raw],
        }
    )


def header_error(sender: Column, subject: Column, mail_time: Column) -> Column:
    """'bad_message' when sender or subject is missing or undecodable, or the date unusable."""
    return F.when(sender.isNull() | subject.isNull() | mail_time.isNull(), F.lit("bad_message"))


def mail_log_headers(mail_log: DataFrame) -> DataFrame:
    """Decode a raw header log into one row per message.

    Copies of a log row (same message_id) count once. Output columns: message_id,
    arrival_seq, sender, subject, date_raw, mail_time, attachment_name, error.
    """
    log = mail_log.dropDuplicates(["message_id"])
    decoded = log.select(
        "message_id",
        "arrival_seq",
        "date_raw",
        decode_header_columns("from_raw", "subject_raw", "attachment_name").alias("h"),
    )
    return decoded.select(
        "message_id",
        "arrival_seq",
        F.col("h.sender").alias("sender"),
        F.col("h.subject").alias("subject"),
        "date_raw",
        mail_time_parse("date_raw").alias("mail_time"),
        F.col("h.attachment_name").alias("attachment_name"),
    ).withColumn("error", header_error(F.col("sender"), F.col("subject"), F.col("mail_time")))
