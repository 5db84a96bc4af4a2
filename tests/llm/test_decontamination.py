import random
import re

import pytest

from claimflow.llm.decontamination import contaminated_documents, item_matches


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def windows(text, size):
    found = words(text)
    return [(at, found[at : at + size]) for at in range(max(len(found) - size, 0) + 1)] if found else []


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of few distinct words, so that windows nearly occur in many places."""
    rng = random.Random(12)
    vocabulary = ["the", "of", "a", "É", "x1", "ñu", "42", *"bcdefghij"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 30]))) for i in range(30)] + [(30, None), (31, ""), (32, "--"), (33, "THE"), (34, "never seen words"), (100, "the the the")]
    documents = [(i, text(rng.randrange(60))) for i in range(60)]
    for i in range(60, 160):
        item = words(items[rng.randrange(30)][1])
        cut = rng.randrange(len(item))
        middle = item[cut:] if i % 3 else item[:cut] + [rng.choice(vocabulary)] + item[cut:]
        documents.append((i, text(5).upper() + " " + " ".join(middle) + "; " + text(4)))
    return items, documents + [(500, None), (501, ""), (502, "..."), (503, " ".join(["the"] * 3000))]


def frames(spark, tables):
    items, documents = tables
    return spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 term", "'w' window", "2 start"), spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 n")


def test_hits_equal_looking_for_every_window_everywhere(spark, tables):
    items, documents = tables
    got = {r.doc_id: r for r in contaminated_documents(spark, *frames(spark, tables)).collect()}
    assert len(got) == len(documents)
    for i, text in documents:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            for _, window in windows(passage, 10):
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        ids.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(ids)), i


def test_proximity_matches_equal_trying_every_place(spark, tables):
    items, documents = tables
    counts = {}
    for _, text in documents:
        for word in words(text):
            counts[word] = counts.get(word, 0) + 1
    expected = set()
    for item, passage in items:
        for at, window in windows(passage, 10):
            if not all(w in counts for w in window):
                continue
            rarest = min(range(len(window)), key=lambda k: (counts[window[k]], k))
            for i, text in documents:
                own = words(text)
                for start in [p - rarest for p, word in enumerate(own) if word == window[rarest]]:
                    far = [min((abs(d) for d in (-2, -1, 0, 1, 2) if 0 <= start + k + d < len(own) and own[start + k + d] == w), default=9) for k, w in enumerate(window)]
                    if max(far) < 9:
                        expected.add((i, item, at, len(window), start, max(far)))
    got = [tuple(r) for r in item_matches(spark, *frames(spark, tables), slack=2).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and {m[-1] for m in got} == {0, 1, 2}


def test_tables_without_rows(spark, tables):
    documents, items = frames(spark, tables)
    assert contaminated_documents(spark, documents.limit(0), items).count() == 0
    assert contaminated_documents(spark, documents, items.limit(0)).filter("n_hit > 0 or size(item_ids) > 0").count() == 0
