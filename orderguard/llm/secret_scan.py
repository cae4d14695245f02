"""Finding secrets in texts by known formats and by a character model.

Known formats are assignments to names such as ``password``, cloud access keys and long
hexadecimal numbers.  Other long tokens are compared under two Markov models of
characters, one of random strings and one of ordinary words and identifiers; a token
that is much likelier under the first is a secret too.  Everything runs on column
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.llm.frames import let

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

#: Training reads about this many texts.
TRAINING_TEXTS = 5000
#: Natural log of how much likelier each character step must be, on average, as part of a random string.
MIN_RATIO = 0.7
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
_BLOCK = 1000


def _blocks(values: Column) -> Column:
    """An array in pieces of ``_BLOCK`` elements, which keeps work on many thousand elements cheap."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(values) - 1) / _BLOCK), F.lit(0)).cast("int")),
                       lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements before it combined, starting from 0."""
    zero = F.lit(0).cast("long")
    total = lambda part: F.aggregate(part, zero, combine)
    within = lambda part, base: F.aggregate(
        part, F.struct(base.alias("next"), F.array().cast("array<bigint>").alias("all")),
        lambda s, x: F.struct(combine(s["next"], x).alias("next"), F.concat(s["all"], F.array(s["next"])).alias("all")))["all"]
    return let(_blocks(values), lambda parts: F.flatten(F.zip_with(parts, within(F.transform(parts, total), zero), within)))


def _with_reach(spans: Column, counts: Callable[[Column], Column] = lambda span: F.lit(True)) -> Column:
    """(span, reach) of sorted spans: the furthest end of the earlier spans that count."""
    ends = F.transform(spans, lambda s: F.when(counts(s), s["end"]).otherwise(F.lit(0).cast("long")))
    return F.arrays_zip(spans.alias("span"), _before(ends, lambda a, b: F.greatest(a, b)).alias("reach"))


def pattern_spans(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Matches of a pattern as an array of (start, kind, end) in code points, end exclusive.

    Matches run from left to right without overlap.  With ``least``, a match counts only
    if its second group has at least so many characters.
    """
    lengths = lambda parts: F.transform(parts, lambda p: F.char_length(p).cast("long"))
    sizes = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    between = lengths(F.split(text, pattern, -1))
    values = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(2))) if least else sizes
    # Text before a match and the match itself, by turns; the text after the last match has no partner.
    pairs = F.filter(F.arrays_zip(between.alias("gap"), sizes.alias("size"), values.alias("value")), lambda p: p["size"].isNotNull())
    spans = let(pairs, lambda found: F.zip_with(
        found, let(F.transform(found, lambda p: p["gap"] + p["size"]), lambda sizes: _before(sizes, lambda a, b: a + b)),
        lambda p, at: F.struct((at + p["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value"))))
    spans = F.transform(F.filter(spans, lambda s: s["value"] >= least), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every pair of neighbouring characters, from rows (sample, is_random).

    Counts start at one.  Characters beyond ASCII share one place.  The result has
    128 * 128 values whatever the size of ``samples``.
    """
    codes = F.transform(F.split("sample", ""), lambda c: F.least(F.ascii(c), F.lit(127)))
    steps = F.transform(F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0))), lambda c, i: F.get(codes, i) * 128 + c)
    counts = (samples.where("sample is not null and is_random is not null").select("is_random", F.explode(steps).alias("step"))
              .groupBy("step").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("plain"))
              .select("step", "random", "plain"))
    seen = {r["step"]: (r["random"], r["plain"]) for r in counts.collect()}
    ratios = []
    for first in range(128):
        rows = [seen.get(first * 128 + second, (0, 0)) for second in range(128)]
        random, plain = (sum(r[k] for r in rows) + 64 for k in (0, 1))
        ratios += [math.log((r + 0.5) / random) - math.log((p + 0.5) / plain) for r, p in rows]
    return ratios


def labelled_samples(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Training rows (sample, is_random) from about ``TRAINING_TEXTS`` texts chosen by hash.

    Random are the values in known formats and digests of the texts, written in
    hexadecimal and base 64.  Plain are all other tokens, alone and joined as in
    identifiers.
    """
    texts = docs.select(F.col(text_column).alias("text")).where("text <> ''")
    share = min(1.0, TRAINING_TEXTS / max(1, texts.count()))
    texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 60)) < int(share * (1 << 60)))
    secrets = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
                       F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
                       F.array(F.sha2("text", 256), F.base64(F.unhex(F.sha2("text", 512)))))
    words = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " "), F.lit("[A-Za-z0-9+/_=-]+"), F.lit(0))
    random = texts.select(F.explode(secrets).alias("sample"), F.lit(True).alias("is_random"))
    joined = let(words, lambda all_words: F.transform(all_words, lambda w, i: F.concat_ws("_", w, F.get(all_words, i + 1))))
    return random.unionByName(texts.select(F.explode(joined).alias("sample"), F.lit(False).alias("is_random")))


def _random_tokens(text: Column, ratios: list[float], known: Column) -> Column:
    """Tokens that look random and that no known span contains; known kinds sort before them at equal starts."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<float>")

    def is_random(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
        total = F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda s, c: F.struct(
            c.alias("last"), (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.get(table, s["last"] * 128 + c).cast("double"))).alias("sum")))
        return total["sum"] >= MIN_RATIO * (F.char_length(token) - 1)

    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    found = F.filter(F.arrays_zip(pattern_spans(text, TOKEN, 3).alias("span"), tokens.alias("token")), lambda x: is_random(x["token"]))
    both = F.array_sort(F.concat(known, F.transform(found, lambda x: x["span"])))
    free = let(both, lambda spans: F.filter(_with_reach(spans, lambda s: s["kind"] < 3), lambda x: (x["span"]["kind"] == 3) & (x["span"]["end"] > x["reach"])))
    return F.when(F.exists(tokens, is_random), F.transform(free, lambda x: x["span"])).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text") -> DataFrame:
    """``docs`` with known_secrets and secrets, arrays of (start, kind, end) in order of start.

    ``kind`` indexes ``KINDS``; ``secrets`` adds the tokens found by the character models
    to the known formats, unless a known secret contains them whole.  Spans may overlap.
    Positions count code points.  A null text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.concat(pattern_spans(text, ASSIGN, 0, least=12), pattern_spans(text, ACCESS, 1), pattern_spans(text, HEX, 2))
    return (docs.withColumn("known_secrets", F.array_sort(known))
            .withColumn("secrets", F.array_sort(F.concat("known_secrets", _random_tokens(text, ratios, F.col("known_secrets"))))))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_secrets(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every run of overlapping spans, given in order of start, replaced by ``mark``."""
    cut = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))
    # What stays lies before each span that begins beyond all earlier ones, and after the last.
    gaps = F.transform(F.filter(_with_reach(spans), lambda x: x["span"]["start"] >= x["reach"]),
                       lambda x: F.struct(x["reach"].alias("start"), x["span"]["start"].alias("end")))
    # Finding a place takes time in proportion to what lies before it, so gaps are cut from sections of the text.
    first = lambda block: F.get(block, F.lit(0))["start"]
    sections = F.transform(_blocks(gaps), lambda block: let(
        cut(text, first(block), F.element_at(block, -1)["end"]),
        lambda section: F.transform(block, lambda g: cut(section, g["start"] - first(block), g["end"] - first(block)))))
    rest = cut(text, F.array_max(F.transform(spans, lambda s: s["end"])), F.char_length(text))
    return F.when(F.size(spans) > 0, F.array_join(F.concat(F.flatten(sections), F.array(rest)), mark)).otherwise(text)
