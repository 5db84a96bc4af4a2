import random

import corpus_pipeline
from claimflow.llm.secret_scan import redacted, scanned_secrets


def fake(rng, alphabet, n):
    """A made-up credential: it belongs to nobody."""
    return "".join(rng.choice(alphabet) for _ in range(n))


def documents(rng):
    """Invented texts; some hold made-up credentials, others harmless long strings."""
    rows, secrets = [], {}
    for i in range(300):
        words = ["".join(rng.choice(["ba", "ri", "ton", "el"]) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
        if i % 6 == 0:
            secrets[i] = fake(rng, "0123456789abcdef", 40)
            words.insert(rng.randrange(40), f'token = "{secrets[i]}"')
        elif i % 6 == 1:
            secrets[i] = "AKIA" + fake(rng, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)
            words.insert(rng.randrange(40), secrets[i])
        elif i % 6 == 2:
            words.insert(rng.randrange(40), fake(rng, "0123456789", 18))
        rows.append((i, " ".join(words)))
    return rows, secrets


def test_secrets_are_found_and_replaced(spark):
    rows, secrets = documents(random.Random(13))
    rows += [(300, None), (301, ""), (302, "ordinaryordinary " * 20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 value", "2 of", "3 score")
    found = scanned_secrets(spark, table)
    got = {(r.doc_id, r.value) for r in found.collect() if r.is_secret}
    assert got == set(secrets.items())
    clean = {r.doc_id: r for r in redacted(table, found).collect()}
    assert clean[0].asDict().keys() == set(table.columns)
    for i, text in rows:
        assert clean[i].text == (text.replace(secrets[i], "[secret]") if i in secrets else text)
    assert scanned_secrets(spark, table.limit(0)).count() == 0


def test_short_signed_and_dotted_credentials(spark):
    rng = random.Random(15)
    rows, _ = documents(rng)
    part = lambda n: fake(rng, "abcdefghijkLMNOPQRSTUVWXYZ0123456789_-", n)
    # All of these credentials are made up for this test.
    token = f"eyJ{part(17)}.eyJ{part(40)}.{part(43)}"
    cases = {
        1000: ('login with password = "Tr0ub4dor&3!x" today', "Tr0ub4dor&3!x"),
        1001: ("connect to db://app:S3cr3t-pw9@host now", "S3cr3t-pw9"),
        1002: (f"send {token} along", token),
        1003: ("MY_DATABASE_PASSWORD=q7#Zk!92m then go", "q7#Zk!92m"),
        1004: ('{"user": "x", "password": "ab 12, cd$"}', "ab 12, cd$"),
    }
    rows += [(i, text) for i, (text, _) in cases.items()]
    rows += [(2000, "a" * 300_000 + ".b" * 100_000 + ' password = "' + "x1" * 100_000), (2001, "Password: must be long, mail john.smith.1985@example.com")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = scanned_secrets(spark, table)
    got = {(r.doc_id, r.value) for r in found.filter("is_secret and doc_id between 1000 and 1999 or is_secret and doc_id = 2001").collect()}
    assert got == {(i, value) for i, (_, value) in cases.items()}
    clean = {r.doc_id: r.text for r in redacted(table, found).collect()}
    assert all(clean[i] == text.replace(value, "[secret]") for i, (text, value) in cases.items())


def test_documents_without_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.in_a_language(spark, docs, "").collect()] == [1]


def test_texts_are_not_moved_to_get_their_language(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, "more words", None), (3, "12", "en")], "doc_id long, text string, lang string")
    named = corpus_pipeline.in_a_language(spark, docs, "")
    assert sorted(map(tuple, named.collect())) == [(1, "some words", "en"), (2, "more words", "en")]
    assert not any(step in named._jdf.queryExecution().executedPlan().toString() for step in ("Join", "Exchange"))


def test_texts_are_not_moved_to_be_mixed(spark, tmp_path):
    columns = ["id doc_id", "repeat('w ', 1 + int(id % 7)) text", "'en' lang", "if(id % 3 = 0, 'a', 'b') source"]
    spark.range(60_000).selectExpr(*columns).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # less than a list of the documents takes
    try:
        plan = corpus_pipeline.mixed(spark, spark.read.parquet(f"{tmp_path}/docs"), "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_pipeline_keeps_clean_documents_and_applies_its_decisions(spark, tmp_path):
    rows, secrets = documents(random.Random(14))
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in rows]
    rows += [(1000 + i, text, None, "c", 0) for i, (_, text, *_) in enumerate(rows[:5])]  # copies
    rows += [(2000, None, None, None, None), (2001, "123 ...", "en", "a", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 copies", "2 row")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    kept = [set(range(300)) | {1000 + i for i in range(5)}, set(range(300)), set(range(300))]
    docs = table
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == table.columns
        if number < 3:
            assert {r.doc_id for r in docs.select("doc_id").collect()} == kept[number]
    texts = [r.text for r in docs.collect()]
    assert not any(s in t for s in secrets.values() for t in texts)
    assert 1.4 < sum(len(t.split()) for t in texts) / sum(len(r[1].split()) for r in rows[:300]) < 1.6
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == len(texts) and tokens.filter("n_tokens = 0").count() == 0


def test_mixture_goes_by_the_language_that_was_found(spark):
    """Made-up texts in two languages: those without a label are mixed like the labelled ones of their language."""
    rng = random.Random(16)
    syllables = {"en": ["the", "ing", "tow", "ash"], "fr": ["eau", "que", "oir", "lle"]}
    kinds = [("en", "en"), ("fr", "fr"), ("fr", None)] * 60
    rng.shuffle(kinds)
    rows = [(i, " ".join("".join(rng.choices(syllables[kind], k=3)) for _ in range(60)), lang, "a") for i, (kind, lang) in enumerate(kinds)]
    docs = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    taken = [r.doc_id for r in corpus_pipeline.mixed(spark, docs, "").collect()]
    times = {kind: sum(kinds[i] == kind for i in taken) for kind in set(kinds)}
    assert times["en", "en"] == 120
    assert 62 < times["fr", "fr"] < 88 and 62 < times["fr", None] < 88
