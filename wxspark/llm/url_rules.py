"""URL filters: a list of host and path rules, and rules mined from labelled URLs.

Frequent combinations of URL tokens are mined from labelled URLs together with
their label (FP-growth). A combination that nearly always comes with one label
becomes a rule. Each rule is indexed under its rarest token, so a URL meets only
the few rules that can match it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABEL = "verdict="


def host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """What a URL is made of: the words of its host, its folders and its query keys, each once."""
    words = F.split(host(url), r"[.\-]")
    folders = F.filter(F.split(path(url), "/"), lambda x: ~x.rlike("[0-9]"))
    keys = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("([^&=]+)(?:=[^&]*)?"), 1)

    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind}="), x))

    return F.coalesce(F.array_distinct(F.concat(named("host", words), named("folder", folders), named("key", keys))), F.array().cast("array<string>"))


def mine(labelled: DataFrame, url_col: str = "url", label_col: str = "verdict", min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules from labelled URLs: needs (tokens), verdict, confidence, support and key (the rarest token needed).

    A rule is left out where one of fewer tokens, all among its own, says the
    same at least as surely. Rows with a null URL or label are ignored; without
    any rows there are no rules.
    """
    baskets = labelled.where(labelled[url_col].isNotNull() & labelled[label_col].isNotNull()).select(
        F.array_append(tokens(labelled[url_col]), F.concat(F.lit(LABEL), labelled[label_col])).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0].startswith(LABEL)).select(
        F.sort_array("antecedent").alias("needs"), F.substr(F.col("consequent")[0], F.lit(len(LABEL) + 1)).alias("verdict"), "confidence", "support")
    rules = rules.where(~F.exists("needs", lambda x: x.startswith(LABEL)))
    each = rules.select("*", F.explode("needs").alias("token")).join(single, "token")
    rules = each.groupBy("needs", "verdict", "confidence", "support").agg(F.min(F.struct("freq", "token"))["token"].alias("key"))
    # A wider rule is met under any token of the narrower one.
    wide = rules.select(F.col("key").alias("token"), F.col("needs").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    covered = rules.select("needs", "verdict", "confidence", F.explode("needs").alias("token")).join(wide, "token").where(
        (F.size("fewer") < F.size("needs")) & (F.col("same") == F.col("verdict")) & (F.col("sure") >= F.col("confidence")) & (F.size(F.array_except("fewer", "needs")) == 0))
    return rules.join(covered.select("needs", "verdict").distinct(), ["needs", "verdict"], "left_anti")


def match_listed(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """url, rule and verdict of the longest listed rule that fits; URLs without one are left out.

    ``listed`` has host, path and verdict. A rule fits its host and all hosts
    below it, where the URL's path begins with the rule's.
    """
    names = F.split("host", r"\.")
    above = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names) - i), "."))
    rules = listed.select(F.col("host").alias("on"), F.col("path").alias("begins"), F.col("verdict").alias("listed"))
    met = urls.select("url", "path", F.explode(F.array_distinct(above)).alias("on")).join(rules, "on").where(F.col("path").startswith(F.col("begins")))
    rule = F.concat("on", "begins")
    best = met.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "listed")).alias("best"))
    return best.select("url", "best.rule", F.col("best.listed").alias("verdict"))


def match_mined(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, verdict and confidence of the surest mined rule whose tokens a URL all has; others are left out."""
    have = urls.select("url", tokens(F.col("url")).alias("has"))
    met = have.select("url", "has", F.explode("has").alias("key")).join(rules, "key").where(F.size(F.array_except("needs", "has")) == 0)
    best = met.groupBy("url").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    return best.select("url", "best.verdict", "best.confidence")


def judge(pages: DataFrame, listed: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", **mining) -> DataFrame:
    """Judge the URL of each page: ``id_col``, host, path, rule, verdict and confidence, one row per input row.

    A listed rule (see match_listed) decides first; rule names it. Otherwise the
    surest mined rule decides, with its confidence; else ``default``. A null URL,
    or one without ``://``, has an empty host and path.
    """
    rows = pages.select(pages[id_col].alias("id"), F.coalesce(pages[url_col].cast("string"), F.lit("")).alias("url"))
    urls = rows.select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    by_list = match_listed(urls, listed).withColumnRenamed("verdict", "listed")
    by_mining = match_mined(urls, mine(labelled, **mining)).withColumnRenamed("verdict", "mined")
    judged = urls.join(by_list, "url", "left").join(by_mining, "url", "left")
    return rows.join(judged, "url").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("listed", "mined", F.lit(default)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("confidence")).alias("confidence"))
