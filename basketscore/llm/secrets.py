"""Secrets in documents: a wide search for candidates, then a forest that removes false alarms.

Any long run of letters and digits may be a key, a card number, a checksum or a file name, and
whatever is assigned to the name of a credential may be a password. A
random forest tells secrets from the rest by how a candidate is built, by how much of it is
made of ordinary words, and by what stands around it. It learns from findings that were
labelled before.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketscore.llm.tables import stored, text_or_empty

#: The end of a text that a credential follows: its name and a sign of assignment, or the user in a URL.
NAMED = (
    r"(?:(?i:token|secret|passw(?:or)?d|passphrase|pwd|bearer|credential|private|auth(?!or(?!i))|(?:api|key)s?(?-i:(?![a-z])))"
    r"[\w.-]{0,40}[\"'\]]{0,3}[ \t]{0,9}[=:]{1,3}>?[ \t]{0,9}[\"']?|://[^\s/@\"']{0,255}:)"
)

#: The password of a URL; a named value, in quotes or up to a space or the next parameter; or at least 16
#: letters, digits or signs of Base64 with a digit among them, and padding.
CANDIDATE = (
    r"(?<=:)(?<=://[^\s/@\"']{0,255}:)(?:[^\s\"'/?#]+(?=@)|(?![0-9]{1,5}[/?#])[^\s\"'@]+(?=@))"
    r"|(?=[^\s\"'=:>])(?<=[=:>\"' \t])(?<=[=:]>?[ \t]{0,9}[\"']?)(?<=" + NAMED + r")(?<!://[^\s/@\"']{0,255}:)(?!//)"
    r"(?:(?<=\")(?:(?!(?<!\\)\")[^\n])++(?=\")|(?<=')(?:(?!(?<!\\)')[^\n])++(?=')|(?:(?!&[\w.-]{1,99}=|[,;)\]}]+(?:\s|$))[^\s\"'])++)"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]|[\"'][^\s\"',;)\]}]))?"
)

#: Keys that their issuers mark by a public prefix.
KEY_FORMATS = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
    r"|AIza[\w-]{35}|[sr]k_(live|test)_[A-Za-z0-9]{16,}|sk-[\w-]{20,}|npm_[A-Za-z0-9]{36}|eyJ[\w-]{10,}.*)$"
)

#: Words that name credentials, and parts of paths with made-up ones.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw(or)?d|pwd|api|auth|bearer|credential|private|key)"
SAMPLE_PATHS = r"(?i)(test|example|sample|fixture|doc|demo)"

#: The most frequent words that count as ordinary.
DICTIONARY = 5_000

_AROUND = 60
_FEATURES = ["length", "distinct", "digits", "capitals", "turns", "ordinary", "sample_path", "credential", "assigned", "named", "quoted"]


def ordinary_words(texts: Column, docs: DataFrame, most: int = DICTIONARY) -> DataFrame:
    """The words of three letters or more that occur most often in all documents."""
    words = docs.select(F.explode(F.split(F.lower(texts), "[^a-z]+")).alias("word")).where(F.length("word").between(3, 20))
    return words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).select("word")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every whole text: the id, ``place`` (from 0 in its document), ``value``, ``path``,
    and the characters ``before`` and ``after`` it."""
    rows = docs.select(
        F.col(f"`{id_col}`").alias(id_col), text_or_empty(path_col).alias("path"), text_or_empty(text_col).alias("text")
    ).withColumn("values", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("values") > 0)
    between = F.split("text", CANDIDATE, -1)
    found = F.arrays_zip(
        F.col("values").alias("value"),
        F.transform(between, lambda part, i: F.right(F.concat(F.coalesce(F.get("values", i - 1), F.lit("")), part), F.lit(_AROUND))).alias("before"),
        F.slice(F.transform(between, lambda part: F.left(part, F.lit(_AROUND))), 2, F.size(between)).alias("after"),
    )
    return rows.select(id_col, "path", F.posexplode(found).alias("place", "found")).select(
        id_col, "place", "found.value", "path", "found.before", "found.after"
    ).where("value is not null")


def _described(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds the features of every finding. Ordinary words are looked up once per distinct value."""
    values = found.select("value").distinct()
    parts = values.select("value", F.explode(F.split(F.lower("value"), "[^a-z]+")).alias("word"))
    known = parts.join(F.broadcast(dictionary), "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    value = F.col("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    return found.join(known, "value", "left").withColumns(
        {
            "length": F.length(value).cast("double"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "turns": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
            "ordinary": F.coalesce("known", F.lit(0)) / F.length(value),
            "sample_path": F.col("path").rlike(SAMPLE_PATHS).cast("double"),
            "credential": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
            "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
            "named": F.col("before").rlike(NAMED + "$").cast("double"),
            "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
        }
    )


def known_formats(found: DataFrame) -> DataFrame:
    """Labels for findings whose format leaves no doubt, for want of reviewed ones.

    Returns ``value`` and ``label``: 1 for a key with a public prefix, a hexadecimal key of 32, 40 or 64 digits that
    is assigned to the name of a credential, and the password of a URL; 0 for a plain number without such a
    name, and for words and signs that stand in for a value.
    """
    value, before = F.col("value"), F.col("before")
    named = before.rlike(NAMED + "$")
    key = value.rlike(KEY_FORMATS) | (named & value.rlike("^(?=.*[A-Fa-f])([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})$"))
    blank = value.rlike(r"(?i)^(null|none|nil|true|false|undefined|[*.x]+|<.*>|\$?\{.*)$")
    label = F.when(blank, 0).when(key | before.rlike(r"://[^\s/@\"']*:$"), 1).when(value.rlike("^[0-9]+$") & ~named, 0)
    return found.select("value", label.alias("label")).where("label is not null").groupBy("value").agg(F.max("label").alias("label"))


def scan(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Every candidate in every document with the forest's opinion of it.

    ``labelled`` holds findings judged before (``value`` and ``label``, 1: secret); without it
    :func:`known_formats` labels three quarters of the values found, and the forest judges all. Returns the
    columns of :func:`candidates`, ``score`` (the chance of a secret) and ``secret``.

    Null texts hold nothing. Repeated rows are reported again. Where the labels know only one kind of
    finding no forest can learn, and the candidates with a credential's name or a public prefix count as secrets.
    """
    found = stored(candidates(docs, id_col, text_col, path_col), "secret-candidates")
    if labelled is None:
        labelled = known_formats(found).where(F.pmod(F.xxhash64("value"), F.lit(4)) != 0)
    dictionary = ordinary_words(text_or_empty(text_col), docs)
    rows = stored(_described(found, dictionary), "described-candidates")
    rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)
    learn = rows.join(labelled.select("value", F.col("label").cast("double").alias("label")), "value").select("features", "label")
    kinds = learn.select("label").distinct().count()
    result = [id_col, "place", "value", "path", "before", "after"]
    if kinds < 2:
        plain = (F.col("named") > 0) | F.col("value").rlike(KEY_FORMATS)
        return rows.select(*result, plain.cast("double").alias("score"), plain.alias("secret"))
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=11, featureSubsetStrategy="sqrt").fit(learn)
    judged = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return judged.select(*result, "score", (F.col("score") >= 0.5).alias("secret"))
