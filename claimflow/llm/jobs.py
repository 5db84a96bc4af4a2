"""One job per operator over the stored tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import contaminated_documents
from claimflow.llm.language_model import scored_documents
from claimflow.llm.languages import identified_languages
from claimflow.llm.mixture import document_copies
from claimflow.llm.pages import main_texts
from claimflow.llm.phrases import spliced_fingerprints
from claimflow.llm.secret_scan import masked, scanned_secrets
from claimflow.llm.sharding import shard_documents
from claimflow.llm.shingle_links import near_documents
from claimflow.llm.token_ids import encoded_documents
from claimflow.llm.vector_links import near_vectors
from claimflow.llm.whitening import whitened_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _id_remainder(modulus: int) -> Column:
    """Remainder of a checksum of the document's id, which divides rows into fixed folds."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % modulus


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links and component per vector."""
    return near_vectors(spark, _table(spark, data_dir, "embeddings"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: class, links and component per document."""
    return near_documents(spark, _table(spark, data_dir, "documents"))


def even_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of near-equal size, equal texts together."""
    placed = shard_documents(spark, _table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return document_copies(spark, _table(spark, data_dir, "documents"))


def encoded_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encoded_documents(spark, _table(spark, data_dir, "documents"), file)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the fourth is held out."""
    documents = _table(spark, data_dir, "documents")
    found = identified_languages(spark, documents, _id_remainder(4) != 2)
    return found.select("doc_id", (_id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model of six of seven folds; the seventh is held out."""
    scored = scored_documents(spark, _table(spark, data_dir, "documents"), _id_remainder(7) != 2)
    return scored.withColumn("held_out", _id_remainder(7) == 2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its splice with the next one, and how alike they are."""
    return spliced_fingerprints(spark, _table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return main_texts(spark, _table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible secrets of every document with their score; the values are masked."""
    found = scanned_secrets(spark, _table(spark, data_dir, "documents"))
    return found.select("doc_id", "place", masked(F.col("value")).alias("masked"), "score", "is_secret")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark, passage by passage."""
    found = contaminated_documents(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitened_vectors(spark, _table(spark, data_dir, "embeddings"))
