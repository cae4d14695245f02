"""URL filtering by a list of site rules, extended by rules mined from URL tokens.

Where no site rule fits, token combinations decide that go with blocked URLs:
frequent-pattern growth finds them among labelled URLs, and they are pruned by support
and confidence.  A URL matches a combination when it has all its tokens.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A mined combination must occur in this share of the URLs, and be blocked in this share of its occurrences.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.9

_BLOCKED = "blocked"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def site_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.

    ``rules`` holds (verdict, host, path prefix); a rule covers its host's subdomains.
    """
    answer = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(prefix)
        answer = F.when(fits, F.struct(F.lit(site + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(answer)
    return answer


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Tokens of a URL: all its host labels, folders and query keys."""
    tagged = lambda tag, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    keys = F.transform(F.split(query, "&"), lambda x: F.split_part(x, F.lit("="), F.lit(1)))
    return F.array_distinct(F.concat(tagged("host ", labels), tagged("folder ", folders), tagged("query ", keys)))


def mine_blocked_tokens(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[list[str]]:
    """Token combinations that mark blocked URLs, from rows (tokens, blocked).

    ``blocked`` is true for URLs known to be bad; false and null both count against a
    combination, so that it says nothing about sites that only look alike in part.
    Tokens are first counted one by one.  Those that mark blocked URLs alone need no company,
    and those too rare among blocked URLs can be in no combination, so patterns are only
    sought among the rest.  There, tokens that always occur together count as one, so that
    long URLs do not multiply the patterns; a combination holds all of them.
    """
    least = math.ceil(min_support * urls.count())
    counts = (urls.select("blocked", F.xxhash64("tokens").cast("decimal(38,0)").alias("url"), F.explode(F.array_distinct("tokens")).alias("token"))
              .groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"), F.sum("url").alias("urls"))
              .where((F.col("n_blocked") >= least) & (F.col("n_blocked") > 0)).collect())
    alone = {r.token for r in counts if r.n_blocked / r.n >= min_confidence}
    together: dict[tuple, list[str]] = {}
    for r in sorted(counts):
        if r.token not in alone:
            together.setdefault((r.n, r.n_blocked, r.urls), []).append(r.token)
    groups = {tokens[0]: tokens for tokens in together.values()}
    mixed = F.array_intersect("tokens", F.array(*map(F.lit, groups)).cast("array<string>"))
    baskets = urls.select(F.when(F.col("blocked"), F.concat(mixed, F.array(F.lit(_BLOCKED)))).otherwise(mixed).alias("items"))
    rules = (FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
             .where(F.col("consequent")[0] == _BLOCKED).select("antecedent").collect())
    kept = [{token} for token in sorted(alone)]
    for tokens in sorted(({t for first in r["antecedent"] for t in groups[first]} for r in rules), key=lambda t: (len(t), sorted(t))):
        if not any(k <= tokens for k in kept):
            kept.append(tokens)
    return [sorted(k) for k in kept]


def has_combination(tokens: Column, combinations: list[list[str]]) -> Column:
    """Whether ``tokens`` contains any combination, by an inverted index.

    Each combination is listed under its rarest token, so a URL is compared only with
    the few listed under its own tokens.
    """
    if not combinations:
        return F.lit(False)
    often = Counter(t for c in combinations for t in c)
    index: dict[str, list[list[str]]] = {}
    for combination in combinations:
        index.setdefault(min(combination, key=lambda t: (often[t], t)), []).append(combination)
    index = F.from_json(F.lit(json.dumps(index)), "map<string, array<array<string>>>")
    listed = F.flatten(F.filter(F.transform(tokens, lambda t: index[t]), lambda x: x.isNotNull()))
    return F.exists(listed, lambda c: F.size(F.array_except(c, tokens)) == 0)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_column: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    Site rules decide first and label the URLs that they cover; the rest is blocked
    only where a combination mined from those labels fits.  Null and odd URLs have an
    empty host and path and are allowed.  Existing columns of these names are replaced.
    """
    url = F.col(url_column)
    host, path = host_and_path(url)
    judged = (pages.withColumns({"_host": host, "_path": path})
              .withColumns({"_rule": site_rule(F.col("_host"), F.col("_path"), rules),
                            "_tokens": url_tokens(url, F.col("_host"), F.col("_path"))}))
    combinations = mine_blocked_tokens(judged.select(F.col("_tokens").alias("tokens"), (F.col("_rule.verdict") == "block").alias("blocked")))
    mined = F.when(has_combination(F.col("_tokens"), combinations), "block").otherwise("allow")
    return judged.withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.rule"),
                               "verdict": F.coalesce("_rule.verdict", mined)}).drop("_host", "_path", "_rule", "_tokens")
