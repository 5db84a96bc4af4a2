import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm import token_ids
from claimflow.llm.token_ids import encoded_documents

# Made up for the test: odd white space, special tokens, combining marks, long runs and long texts.
ODD = [
    None, "", " ", "a<|endoftext|>b  <|startoftext|>", "x" * 9000, "don't we'll  I'M\t\n ok", "é ́a 　c d", "ΑΣ ΑΣ. İ ǅ",
    "日本語" * 3000, "the end " * 5000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_round_trip_equal_the_library(spark, name):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abcé1!'  \n") for _ in range(rng.randrange(400))) for _ in range(100)]
    texts += ["".join(rng.choice("abcé1!'") for _ in range(12_000))]
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in encoded_documents(spark, table, file).collect()}
    library = Tokenizer.from_file(file)
    library.no_truncation()
    library.no_padding()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, repr(text)[:80]
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert encoded_documents(spark, table.limit(0), file).count() == 0


def test_remembered_words_take_no_more_than_their_share(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", 1 << 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_ids.Encoder(file.read())
    tracemalloc.start()
    try:
        for first in range(0, 60_000, 1000):
            encoder.encode_words([f" w{i}" for i in range(first, first + 1000)])
        taken = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert 1 << 19 < taken < 5 << 19


def test_python_gets_few_rows_at_once(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    try:
        for given, kept in (("10000", "1000"), ("0", "1000"), ("200", "200")):
            spark.conf.set(setting, given)
            encoded_documents(spark, table, file)
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)
