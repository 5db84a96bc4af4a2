"""From raw documents to token ids of a mixed training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table; it is written as Parquet and read
again as the documents of the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.languages import UNDETERMINED, identified_languages
from claimflow.llm.mixture import document_copies
from claimflow.llm.secret_scan import redacted, scanned_secrets
from claimflow.llm.shingle_links import near_documents
from claimflow.llm.token_ids import encoded_documents
from claimflow.session import new_run_dir


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which is written first so that Spark knows its size."""
    path = f"{new_run_dir(spark, 'corpus')}/dropped"
    dropped.select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language that every document is found to be written in; the mixture goes by it.

    Documents without any letter (null and empty texts too) are in no language and are dropped; others stay, also
    if no document is labelled and no language can be learned.
    """
    found = identified_languages(spark, docs, F.lit(True), whole_rows=True).filter(F.col("row.text").rlike(r"\p{L}"))
    lang = F.when(F.col("lang_pred") == UNDETERMINED, F.col("row.lang")).otherwise(F.col("lang_pred"))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return _without(spark, docs, near_documents(spark, docs).filter("not kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    out = redacted(docs, scanned_secrets(spark, docs))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources and their languages asks for: not at all, once or twice."""
    taken = document_copies(spark, docs, source=F.struct("source", "lang"), whole_rows=True)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text that they decode to."""
    encoded = encoded_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = F.sha2(F.encode("decoded", "UTF-8"), 256)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", decoded.alias("decoded_sha256"))


STAGES = [
    ("language", in_a_language),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixture", mixed),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
