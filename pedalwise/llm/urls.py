"""URL filter: explicit rules first, character language models for all other URLs.

Two variable-order Markov models learn how accepted and rejected URLs are written. Each order's
estimate of the next character is smoothed with that of the next lower order, so contexts never seen
fall back by themselves. A URL is rejected when the rejecting model explains it better than the
accepting one by more than a calibrated margin per character.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.exchange import stored
from pedalwise.sources.tables import table_scan

# Which hosts (with their subdomains) and paths are settled, and how.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

_START, _END, _SMOOTHING = "\u0002", "\u0003", 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as struct (size, rule, verdict)."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for host, path, verdict in rules]
    return F.array_max(F.array(*fits))


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """A row for each character of each URL and its end, with the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return urls.withColumn("padded", padded).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("padded") - order)).alias("at")).select(
        *urls.columns, F.expr(f"substring(padded, at, {order + 1})").alias("gram"))


def _log_ratios(known: DataFrame, order: int) -> DataFrame:
    """Log-likelihood of each gram's last character in accepted over rejected URLs.

    ``known`` has every gram with its counts ``allow`` and ``block``, which may be 0.
    """
    kinds = ("allow", "block")
    model = known.select("gram", *(F.lit(1 / 256).alias(f"p_{k}") for k in kinds))
    for size in range(order + 1):
        tail = F.expr(f"right(gram, {size + 1})")
        seen = known.groupBy(tail.alias("tail")).agg(*(F.sum(k).alias(k) for k in kinds))
        context = F.expr(f"left(tail, {size})")
        total = seen.groupBy(context.alias("context")).agg(*(F.sum(k).alias(f"all_{k}") for k in kinds))
        seen = seen.withColumn("context", context).join(total, "context").drop("context")
        model = model.withColumn("tail", tail).join(seen, "tail").select("gram", *(
            ((F.col(k) + _SMOOTHING * F.col(f"p_{k}")) / (F.col(f"all_{k}") + _SMOOTHING)).alias(f"p_{k}") for k in kinds))
    return model.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES, order: int = 4,
               wrongly_rejected: float = 0.01) -> DataFrame:
    """Verdict per URL: ``(id, host, path, rule, verdict, score)``.

    ``rules`` are (host, path, verdict): a rule fits its host and all subdomains if the URL's path starts
    with the rule's; the longest wins. The models learn from four fifths of the URLs with a rule. The
    margin is the score below which ``wrongly_rejected`` of the accepted URLs of the remaining fifth
    lie, and at most 0. ``score`` is the log-likelihood difference per character, positive for URLs like
    accepted ones. The models read whole URLs, the query string included; only the rules look at host and path
    alone. Null URLs count as empty, and texts without ``://`` have no host and no path.
    Null and repeated ids are allowed; each row gets its verdict.
    """
    whole = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), whole.alias("url"))
    # Equal URLs are scored once.
    urls = rows.groupBy("url").agg(F.count("*").alias("n")).withColumns(dict(zip(("host", "path"), url_parts(F.col("url")))))
    urls = stored(urls.withColumn("by", matching_rule(rules)).withColumn("key", F.xxhash64("url")).withColumn(
        "learn", F.when(F.pmod("key", F.lit(5)) > 0, F.col("by.verdict"))))
    grams = _grams(urls.select("key", "learn", "n", "url"), order).groupBy("key", "learn", "n", "gram").agg(F.count("*").alias("times"))
    grams = stored(grams)
    weight = lambda kind: F.sum(F.when(F.col("learn") == kind, F.col("n") * F.col("times")).otherwise(0)).alias(kind)
    ratios = _log_ratios(stored(grams.groupBy("gram").agg(weight("allow"), weight("block"))), order)
    scores = grams.join(ratios, "gram").groupBy("key").agg((F.sum(F.col("times") * F.col("ratio")) / F.sum("times")).alias("score"))
    scored = stored(urls.join(scores, "key"))
    margin = scored.where("learn IS NULL AND by.verdict = 'allow'").agg(
        F.least(F.lit(0.0), F.coalesce(F.percentile_approx("score", wrongly_rejected, 10000), F.lit(0.0)))).first()[0]
    verdict = F.coalesce("by.verdict", F.when(F.col("score") < margin, "block").otherwise("allow"))
    judged = scored.select("url", "host", "path", F.col("by.rule").alias("rule"), verdict.alias("verdict"), "score")
    return rows.join(judged, "url").select(
        "id", "host", "path", "rule", "verdict", "score")


def run_judge_urls(spark: SparkSession, source: str) -> DataFrame:
    """Accept or reject the URL of every page of the source."""
    return judge_urls(table_scan(spark, source, "pages")).withColumnRenamed("id", "page_id")
