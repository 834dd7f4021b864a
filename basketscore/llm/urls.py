"""URL filtering by rules and, where no rule fits, by two character language models.

One model learns how accepted URLs are written, the other how rejected ones are. Both
predict each character from up to two before it, falling back to shorter contexts as far
as a context was seen rarely. A URL is accepted when the accepted model explains it
better: the mean difference of the log-likelihoods per character must reach a limit that
is set on URLs held back from the models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketscore.llm.tables import stored

#: The characters that the models tell apart: edge, other, digit, letters, signs.
_SYMBOLS = "^~0abcdefghijklmnopqrstuvwxyz./-_?=&#:%"
_COUNT = len(_SYMBOLS)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict, host and path of each rule.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule for the host or a parent of it whose path begins the URL's, else null.

    A struct of ``rule`` and ``verdict``. Meant for a short list of rules.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _trigrams(urls: DataFrame) -> DataFrame:
    """One row per character of each ``url``: the codes ``a``, ``b``, ``c`` of it and the two before it."""
    plain = F.regexp_replace(F.translate("url", _UPPER + "123456789", _LOWER + "0" * 9), r"[^0a-z./\-_?=&#:%]", "~")
    codes = F.transform(F.split(F.concat(F.lit("^^"), plain, F.lit("^")), ""), lambda c: F.instr(F.lit(_SYMBOLS), c) - 1)
    spelled = urls.withColumn("codes", F.filter(codes, lambda c: c >= 0))
    shifted = F.arrays_zip(
        F.col("codes").alias("a"), F.slice("codes", 2, F.size("codes")).alias("b"), F.slice("codes", 3, F.size("codes")).alias("c")
    )
    return spelled.select(*urls.columns, F.inline(shifted)).where("c is not null")


def _models(trigrams: DataFrame) -> DataFrame:
    """For every trigram the log-likelihood of its last character if accepted, less that if rejected.

    The table has a row for every combination of symbols, so its size is fixed. A context passes
    on as much weight to the next shorter one as it was followed by different characters.
    """
    counts = trigrams.groupBy("a", "b", "c").agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block"))
    )
    code = F.col("id")
    grid = trigrams.sparkSession.range(_COUNT**3).select(
        *(F.floor(code / _COUNT**n % _COUNT).cast("int").alias(name) for name, n in (("a", 2), ("b", 1), ("c", 0)))
    )
    every = grid.join(counts, ["a", "b", "c"], "left").fillna(0)

    def log_likelihood(seen: str) -> Column:
        def total(value: Column, *keys: str) -> Column:
            return F.sum(value).over(Window.partitionBy(*keys))

        n = F.col(seen)
        alone = (total(n, "c") + 1) / (total(n, "one") + _COUNT)
        pair = F.col(f"{seen}_pair")
        kinds = total(((F.col("a") == 0) & (pair > 0)).cast("int"), "b")
        after_one = F.when(total(n, "b") > 0, (pair + kinds * alone) / (total(n, "b") + kinds)).otherwise(alone)
        kinds = total((n > 0).cast("int"), "a", "b")
        return F.log(F.when(total(n, "a", "b") > 0, (n + kinds * after_one) / (total(n, "a", "b") + kinds)).otherwise(after_one))

    paired = every.withColumn("one", F.lit(1)).withColumns(
        {f"{v}_pair": F.sum(v).over(Window.partitionBy("b", "c")) for v in ("allow", "block")}
    )
    return paired.select("a", "b", "c", (log_likelihood("allow") - log_likelihood("block")).alias("gain"))


def _limit(scored: DataFrame) -> float:
    """The score that best splits accepted from rejected URLs, each kind counting as much."""
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block"))
    )
    below, all_rows = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    right = F.lit(0.0)
    for verdict, sign in (("block", 1), ("allow", -1)):
        share = F.coalesce(F.sum(verdict).over(below), F.lit(0)) / F.greatest(F.sum(verdict).over(all_rows), F.lit(1))
        right += sign * share
    best = steps.withColumn("right", right).orderBy(F.desc("right"), F.abs("score")).first()
    return best["score"] - 0.005 if best and best["right"] > 0 else 0.0


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict on the URL of every page.

    Returns the id, ``host``, ``path``, ``rule`` (the one that decided, or null), ``verdict`` (``allow`` or
    ``block``) and ``score``, by which the models decide without a rule. They learn from the URLs
    that rules decide, each counted once; if there are none they allow all. A null URL
    is judged as an empty one. Repeated rows stay.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias(id_col), F.coalesce(F.col(f"`{url_col}`"), F.lit("")).alias("url"))
    urls = rows.select("url").distinct().withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    urls = stored(urls.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("by_rule")), "urls")

    known = urls.where("by_rule is not null").select("url", F.col("by_rule.verdict").alias("verdict"))
    held_back = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    models = stored(_models(_trigrams(known.where(~held_back))), "url-models")
    gains = _trigrams(urls.select("url")).join(F.broadcast(models), ["a", "b", "c"])
    scores = stored(gains.groupBy("url").agg(F.avg("gain").alias("score")), "url-scores")
    limit = _limit(known.where(held_back).join(scores, "url"))

    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    judged = urls.join(scores, "url").select(
        "url", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_model).alias("verdict"), "score"
    )
    return rows.join(judged, "url").select(id_col, "host", "path", "rule", "verdict", "score")
