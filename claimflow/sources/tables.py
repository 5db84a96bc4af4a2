"""Readers for the stored inputs, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimflow.specs import GOODWILL, TOTAL_LOSS

CELL_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)
CELLS_TYPE = T.ArrayType(CELL_TYPE)

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("arrival_seq", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

MAIL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("from_raw", T.StringType()),
        T.StructField("subject_raw", T.StringType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("attachment_name", T.StringType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("datemode", T.IntegerType()),
        T.StructField("cells", CELLS_TYPE),
        T.StructField("error", T.StringType()),
    ]
)

ALLOWLIST_SCHEMA = T.StructType(
    [T.StructField("sender", T.StringType()), T.StructField("reply_to", T.StringType())]
)

SCHEMAS = {
    "inbox": INBOX_SCHEMA,
    "mail_log": MAIL_LOG_SCHEMA,
    "sheet_cells": SHEET_ROWS_SCHEMA,
    "allowlist": ALLOWLIST_SCHEMA,
    "claims_goodwill": GOODWILL.target_schema,
    "claims_total_loss": TOTAL_LOSS.target_schema,
}

STORED_TABLE = {"goodwill": "claims_goodwill", "total_loss": "claims_total_loss"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
