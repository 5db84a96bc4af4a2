import hashlib
import random

import pyarrow as pa

from claimflow.llm.phrases import fingerprinted_documents, fingerprints, likeness, spliced_fingerprints


def test_equal_passages_have_equal_phrases_at_any_offset():
    rng = random.Random(11)
    passage = "".join(rng.choice("abcdefg ") for _ in range(4000))
    other = "".join(rng.choice("hijklmn ") for _ in range(400))
    one, moved, apart, alone = fingerprints(pa.array([passage, other[:37] + passage, other, passage], pa.large_string()))
    assert one == alone and likeness(one, moved) > 0.8 and likeness(one, apart) < 0.05
    assert fingerprints(pa.array(["", "a", "a" * 50_000, "ab" * 9], pa.large_string()))[0] == ""


def test_short_fingerprints_are_compared_as_a_whole():
    assert likeness("0000000100000005", "0000000200000005") == 1 / 3


def test_splices_with_the_next_text(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice("abcdé 😀\n") for _ in range(rng.choice([1, 7, 900, 3000]))) for _ in range(120)]
    texts += [None, "", "x" * 100_000, texts[3], texts[3]]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 part", "true copy").repartition(4)
    got = {r.doc_id: r for r in spliced_fingerprints(spark, table).collect()}
    for k, (i, t) in enumerate(rows):
        t, after = t or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and (edited != t or got[i].near_edited == 1)
    plain = {r.doc_id: r.fingerprint for r in fingerprinted_documents(spark, table).collect()}
    assert plain == {i: r.fingerprint for i, r in got.items()}
    long = [r for r in got.values() if 900 <= r.n_chars <= 3000]
    assert sum(r.near_edited > r.near_next for r in long) >= 0.95 * len(long)
    assert spliced_fingerprints(spark, table.limit(0)).count() == 0
    assert spliced_fingerprints(spark, table.filter("doc_id = -50")).first().near_next == 1
