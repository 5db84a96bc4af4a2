"""Secrets in texts: candidate strings, filtered by a random forest.

Every long run of letters, digits and the signs of encoded data is a candidate, with single dots
inside it. So is every whole value, of any length and signs, that is assigned to a credential's name
or stands before the host of an address. Most are ordinary words, numbers, addresses or paths. The
forest tells them apart by their length, their character transitions, how much of them dictionary
words cover, path signs, and the words next to them. It is trained from labelled findings. Everything runs as Spark SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import new_run_dir

# Names that credentials are assigned to.
NAMES = "token|secret|password|passwrd|passwd|pwd|api.?key|access.?key|private.?key|credential|bearer"
NAMED = rf"(?i)({NAMES})\W{{0,24}}$"

# Groups are possessive where they repeat, so that a very long value needs no deep recursion.
RUN = r"(?:(?<![A-Za-z0-9+/_-])|(?<=://))(?!(?<=:)//)[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_-]|\.(?=[A-Za-z0-9+/_-])){15,}+"
# The name itself is no candidate where a value is assigned to it.
RUN += rf"(?!(?<=(?i:{NAMES}))[\"'\])]{{0,3}}\s{{0,20}}[:=])"
USER_PART = r"(?<=:)(?<=//[^\s/:@]{0,255}:)[^\s/]+(?=@)|(?<=://)[^\s/:@]++(?=@)"
ASSIGNED = (
    r"""(?<=[:=>\s"'`])(?<=[:=]>?[ \t]{0,20}\\?["'`]?)"""
    rf"(?<=(?i:{NAMES})\W{{1,24}})"
    r"""(?:(?<=\\["'])[^"'\\\r\n]++(?=\\)|(?<!\\)(?:(?<=")(?:[^"\\\r\n]|\\.)++(?=")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`))"""
    r"""|[^\s"'`\\=:>][^\s"'`]*(?<![,;.)\]}]))"""
)
# No candidate begins within a word; asking that first spares most places the rest.
CANDIDATE = rf"(?<![A-Za-z0-9+_-])(?:{USER_PART}|{ASSIGNED}|{RUN})"
LONG = 16  # characters of a run at least
CONTEXT_CHARS = 48

DICTIONARY_WORDS = 300
TRAINING_FINDINGS = 5000  # labelled findings of each kind that the forest is trained on, about
TREES, TREE_DEPTH = 24, 6

# Public formats: ids of access keys, and signed web tokens.
KNOWN_FORMAT = r"(^|\.)(AKIA|ASIA)[A-Z0-9]{16}(\.|$)|^eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*$"
# Words and numbers, alone or joined as in paths and host names; and the start of a call or an index in source code.
PLAIN = r"^(?:[A-Z]?[a-z]++|[0-9]++)(?:[./_-]++(?:[A-Z]?[a-z]++|[0-9]++))*+/?$"
CODE = r"^[A-Za-z_][\w.]*+[(\[]"
SURE_CHARS = 8  # a shorter value with letters and digits may be a name or an amount

FEATURES = ["length", "runs", "digits", "capitals", "familiar_pairs", "dictionary", "path_signs", "in_path", "named", "assigned", "quoted", "signs", "user_part"]


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, place, value, before, after)``: every candidate of every whole text with what is next to it."""
    found = documents.filter(F.col("text").rlike(CANDIDATE))
    found = found.select("doc_id", F.split("text", CANDIDATE, -1).alias("between"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    between, values, nothing = F.col("between"), F.col("values"), F.array(F.lit(""))
    rows = found.select(
        "doc_id",
        F.posexplode(
            F.arrays_zip(
                values.alias("value"), between.alias("before"), F.slice(between, 2, 2_000_000_000).alias("after"),
                F.concat(nothing, values).alias("value_before"), F.concat(nothing, between).alias("further_before"),
            )
        ).alias("place", "row"),
    )
    rows = rows.filter("row.value is not null")
    last = lambda name: F.right(F.col(name), F.lit(CONTEXT_CHARS))
    before = F.concat(last("row.further_before"), last("row.value_before"), last("row.before"))
    return rows.select(
        "doc_id", "place", "row.value", F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.coalesce("row.after", F.lit("")), F.lit(CONTEXT_CHARS)).alias("after"),
    )


def rule_labels(found: DataFrame) -> DataFrame:
    """Add ``label`` where it is beyond doubt: 1 for a credential, 0 for a harmless string, else null.

    Known formats, passwords in addresses, and values with letters and digits that are assigned to a
    credential's name are credentials. Words, numbers and paths of them are harmless, and so are mail
    addresses; but what is assigned to a credential's name is so only if it is an unquoted word or source code.
    """
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    named, quoted = before.rlike(NAMED), before.rlike("[\"'`]$")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(r"\s|://") & (F.length(value) >= SURE_CHARS)
    code = ~quoted & value.rlike(CODE)
    secret = value.rlike(KNOWN_FORMAT) | _in_user_part(":") | mixed & named & ~code
    harmless = value.rlike(PLAIN) & ~named | ~quoted & value.rlike("^[A-Z]?[a-z]+$") | code | after.startswith("@") & ~_in_user_part("") | before.endswith("@")
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def _in_user_part(end: str) -> Column:
    """Whether a value stands before the host of an address: after a user's name (``end`` is a colon), or alone."""
    return F.col("before").rlike(r"//[^\s/:@]*:$" if end else r"//([^\s/:@]*:)?$") & F.col("after").startswith("@")


def dictionary(documents: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more in all texts, longest first."""
    spoken = documents.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).filter(F.length("word").between(3, 12))
    rows = spoken.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()
    return sorted((r.word for r in rows), key=lambda w: (-len(w), w))


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the columns ``FEATURES``."""
    value, length = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    pairs = sorted({w[i : i + 2] for w in words for i in range(len(w) - 1)}) or ["--"]
    flag = lambda condition: condition.cast("double")
    return found.withColumns(
        {
            "length": length.cast("double"),
            "runs": count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") / length,
            "digits": count("[0-9]") / length,
            "capitals": count("[A-Z]") / length,
            "familiar_pairs": F.regexp_count(F.lower(value), F.lit(f"(?=({'|'.join(pairs)}))")) / length,
            "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(words) or "--", "")) / length,
            "path_signs": count("[./_-]") / length,
            "in_path": flag(F.col("before").rlike(r"[@./\\]$") | F.col("after").rlike(r"^[@./\\]\w")),
            "named": flag(F.col("before").rlike(NAMED)),
            "assigned": flag(F.col("before").rlike(r"[=:]>?\s*\\?[\"'`]?$")),
            "quoted": flag(F.col("before").rlike("[\"'`]$")),
            "signs": count(r"[^A-Za-z0-9\s./_-]") / length,
            "user_part": flag(_in_user_part("")),
        }
    )


def scanned_secrets(spark: SparkSession, documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of every whole text, with its probability of being a secret.

    ``documents``: ``doc_id`` and ``text``. ``labelled``: findings to learn from, as ``candidates`` gives
    them with a ``label`` (1 secret, 0 harmless); by default the candidates that ``rule_labels``
    decides. Returns ``doc_id``, ``place`` (0, 1, 2 ... within the text), ``value``, ``score`` and
    ``is_secret`` (a score of a half or more). Null and empty texts have no candidates. If all labels
    are equal, every candidate gets that label as its score; without labels it is 0. Other columns
    are ignored; an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    path = f"{new_run_dir(spark, 'secrets')}/candidates"
    with_features(candidates(documents), dictionary(documents)).write.parquet(path)
    found = spark.read.parquet(path)
    known = rule_labels(found) if labelled is None else with_features(labelled, dictionary(documents))
    known = known.filter(F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        scored = found.withColumn("score", F.lit(float(next(iter(counts), 0.0))))
        return _verdicts(scored)
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, TRAINING_FINDINGS / n)))
    chance = F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_003)) / 1_000_003
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=11)
    model = forest.fit(vectors.transform(known.filter(chance < share[F.col("label")])).select("features", "label"))
    scored = model.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return _verdicts(scored)


def _verdicts(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "place", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redacted(documents: DataFrame, findings: DataFrame, mark: Column | str = "[secret]") -> DataFrame:
    """``documents`` with every secret of ``findings`` replaced by ``mark`` in its own text.

    Short secrets are replaced only where no letter or digit adjoins them, since other words may contain them.
    Documents without secrets stay where they are, unless those with some are too many for their ids to be broadcast.
    """
    mark = F.lit(mark)
    path = f"{new_run_dir(documents.sparkSession, 'secrets')}/values"
    findings.filter("is_secret").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("value").alias("values")).write.parquet(path)
    values = documents.sparkSession.read.parquet(path)
    longest_first = F.transform(F.reverse(F.array_sort(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))))), lambda s: s.v)
    packed = documents.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    literal = lambda v: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    plain_mark = F.replace(F.replace(mark, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))
    replaced = lambda t, v: F.when(F.length(v) >= LONG, F.replace(t, v, mark)).otherwise(F.regexp_replace(t, literal(v), plain_mark))
    clean = F.aggregate(longest_first, F.col("row.text"), replaced)
    ids, own = values.select("of"), F.col("key") == F.col("of")
    changed = packed.join(ids, own, "left_semi").join(values, own).select(F.col("row").withField("text", clean).alias("row"))
    return packed.join(ids, own, "left_anti").select("row").unionByName(changed).select("row.*")


def masked(value: Column) -> Column:
    """The first quarter of a value, four characters at most, then how many follow."""
    shown = F.least(F.lit(4), F.floor(F.length(value) / 4)).cast("int")
    return F.concat(F.left(value, shown), F.lit("…+"), (F.length(value) - shown).cast("string"))
