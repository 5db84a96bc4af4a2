import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from claimflow.llm.chains import run_chains
from claimflow.llm.languages import UNDETERMINED, identified_languages
from claimflow.llm.jobs import document_scores
from claimflow.llm.language_model import scored_documents

SYLLABLES = {"aa": ["ka", "no", "ri", "ta", "mo"], "bb": ["sch", "ung", "ein", "auf", "ber"], "cc": ["tion", "eux", "ais", "quel", "oi"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_chains_equal_plain_recursions():
    rng = np.random.default_rng(0)
    lengths = [0, 1, 5, 200, 64, 128, 0]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    emit, move, begin = rng.random((starts[-1], 3)) + 0.01, rng.random((3, 3)), rng.random(3)
    chain = run_chains(emit, starts, move, begin, posteriors=True)
    moves = np.zeros((3, 3))
    for d, (a, b) in enumerate(zip(starts, starts[1:])):
        forward = [begin / begin.sum()]
        for t in range(a, b):
            forward.append((forward[-1] @ move) * emit[t])
        assert abs(math.log(forward[-1].sum()) - chain.log_weight[d]) < 1e-8
        back = np.ones(3)
        for t in range(b - 1, a - 1, -1):
            state = forward[t - a + 1] * back
            assert np.allclose(state / state.sum(), chain.states[t])
            step = np.outer(forward[t - a], emit[t] * back) * move
            moves += step / step.sum()
            back = move @ (emit[t] * back)
            back /= back.max()
    assert np.allclose(moves, chain.moves)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    rows = [(i, text(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(langs)]
    rows += [(400, None, "aa"), (401, "", None), (402, "12 ... !", "bb"), (403, text(rng, "aa", 60_000), None)]
    rows += [(404, text(rng, "bb", 40) + " " + text(rng, "cc", 15), None)]  # switches language
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' lang_pred", "1 score")
    got = {r.doc_id: r for r in identified_languages(spark, table, F.col("doc_id") % 4 != 2).collect()}
    held_out = [i for i in range(400) if i % 4 == 2]
    assert sum(got[i].lang_pred == langs[i] for i in held_out) >= 0.97 * len(held_out)
    assert [(got[i].lang_pred, got[i].score) for i in (400, 401, 402)] == [(UNDETERMINED, 0.0)] * 3
    assert got[403].lang_pred == "aa" and got[404].lang_pred == "bb" and 0.6 < got[404].score < 0.85
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)
    assert identified_languages(spark, table.limit(0), F.lit(True)).count() == 0
    assert {r.lang_pred for r in identified_languages(spark, table.limit(5), F.lit(False)).collect()} == {UNDETERMINED}


def test_languages_are_learned_from_long_texts(spark):
    rng = random.Random(17)
    rows = [(i, text(rng, lang, 6000), lang) for i, lang in enumerate(["aa", "bb"] * 4)] + [(8, text(rng, "bb", 30), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identified_languages(spark, table, F.lit(True)).collect()}
    assert got == {i: lang or "bb" for i, _, lang in rows}


def test_language_model_beats_single_words_on_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, rng.choice(list(SYLLABLES)), rng.randrange(1, 60))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "Never SEEN"), (603, rows[0][1] + "\n" + rows[1][1].upper()), (604, text(rng, "aa", 30_000))]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 n", "2 key", "3 base")
    got = {r.doc_id: r for r in scored_documents(spark, table, F.col("doc_id") % 7 != 2).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws)
        assert abs(got[i].base_score - base) <= 1e-9 * abs(base) + 1e-9
        assert math.isfinite(got[i].score) and got[i].score < 0
    held_out = [got[i] for i in range(600) if i % 7 == 2]
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
    assert scored_documents(spark, table.limit(0), F.lit(True)).count() == 0


def test_language_model_beats_single_words_on_held_out_documents(spark, data_root):
    found = document_scores(spark, f"{data_root}/sf0.001").filter("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("alone")).first()
    assert found.model > found.alone


def test_language_model_learns_states_from_long_texts_only(spark, monkeypatch):
    from claimflow.llm import language_model as lm

    monkeypatch.setattr(lm, "SAMPLE_CHARS", 200)
    rng = random.Random(16)
    rows = [(i, text(rng, list(SYLLABLES)[i % 3], 300)) for i in range(60)]
    got = scored_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert sum(r.score for r in got) > 0.95 * sum(r.base_score for r in got)


def test_word_probabilities_add_up_to_one():
    from claimflow.llm import language_model as lm

    symbols = lm.Symbols(np.array([3, 9]), np.array([5, 2]), np.zeros((lm.ENDINGS, 2), np.int64))
    model = lm.first_model(pa.array(["a b a", "c d"], pa.large_string()), symbols)
    assert np.allclose(model.emit.sum(0), 1) and np.allclose(model.move.sum(1), 1)


def test_rare_words_share_symbols_without_changing_counts(spark, monkeypatch):
    from claimflow.llm import language_model as lm

    monkeypatch.setattr(lm, "COMMON_WORDS", 40)
    rows = [(i, f"the w{i % 9} and r{i % 50} of x{i}") for i in range(300)]
    got = {r.doc_id: r for r in scored_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2).collect()}
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*t.split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert got[i].n_known == sum(w in counts for w in words) and abs(got[i].base_score - base) < 1e-8
