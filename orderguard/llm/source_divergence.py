"""How differently the sources of a language use its words.

For every language, ``CountVectorizer`` learns the terms that enough documents hold and
turns each document into a sparse vector of counts.  The vectors are summed per source.
Each source gives every term a smoothed probability, also the terms that it never uses,
and two sources differ by the sum of (p - q)^2 / (p + q) over all terms of the language.

Everything is counted in whole numbers, so results do not depend on the order of work.
The terms of one language pass through Spark's driver, as they do for any
``CountVectorizer``; counts and documents never do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderguard.llm.frames import prepare
from orderguard.session import run_concurrently, work_dir

#: A term needs this many documents of its language.
LEAST_DOCS = 10
TOP_TERMS = 10
#: Probabilities are whole numbers of this unit's parts.
UNIT = 1_000_000_000
#: Terms of one language whose counts are compared in one task.
BLOCK_TERMS = 4096

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands in enough extra rows that every language has a vocabulary; no term holds a space.
_FILLER = " "


def terms_of(text: Column) -> Column:
    """The runs of letters in a text: A to Z, as a to z, and everything outside ASCII."""
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(plain, F.lit(r"[a-z\x80-\x{10FFFF}]++"), F.lit(0))


def _count_language(docs: DataFrame, least_docs: int, path: str) -> None:
    """Write (source, term, place, count) of one language's documents (source, terms)."""
    spark = docs.sparkSession
    filler = spark.range(least_docs).select(F.array(F.lit(_FILLER)).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_docs), vocabSize=2**31 - 1).fit(
        docs.select("terms").unionAll(filler))
    vector = F.unwrap_udt("vector")
    sums = (model.transform(docs).select("source", F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias("index", "n"))
            .groupBy("source", "index").agg(F.sum(F.col("n").cast("bigint")).alias("count")))
    terms = [(index, term) for index, term in enumerate(model.vocabulary) if term != _FILLER]
    vocabulary = spark.createDataFrame(pa.table({
        "index": pa.array([index for index, _ in terms], pa.int32()), "term": pa.array([term for _, term in terms], pa.string()),
        "place": pa.array(range(len(terms)), pa.int32())}))
    sums.join(vocabulary, "index").select("source", "term", "place", "count").write.parquet(path)


def count_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, source, term, place, count): how often a source uses each term of a language.

    ``docs`` has lang, source and text; a null in any of them counts as ''.  ``place`` numbers
    the terms of a language.  Terms in fewer than ``least_docs`` documents of the language are
    left out, as are terms that a source does not use.
    """
    spark = docs.sparkSession
    prepare(spark)
    path = work_dir(spark, "term-counts")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Parquet folders can't be named after any text, so languages are numbered.
    languages = [r.lang for r in docs.select("lang").distinct().sort("lang").collect()]
    numbers = spark.createDataFrame([(k, lang) for k, lang in enumerate(languages)], "part int, lang string")
    (docs.join(F.broadcast(numbers), "lang").select("part", "source", terms_of(F.col("text")).alias("terms"))
     .write.partitionBy("part").parquet(f"{path}/terms"))
    read = lambda k: spark.read.schema("source string, terms array<string>").parquet(f"{path}/terms/part={k}")
    run_concurrently({k: lambda k=k: _count_language(read(k), least_docs, f"{path}/counts/part={k}") for k in range(len(languages))})
    if not languages:
        return spark.createDataFrame([], "lang string, source string, term string, place int, count bigint")
    counts = spark.read.schema("source string, term string, place int, count bigint, part int").parquet(f"{path}/counts")
    return counts.join(F.broadcast(numbers), "part").select("lang", "source", "term", "place", "count")


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exactly; 1 without terms."""
    wide = lambda c: c.cast("decimal(19,0)")
    part = F.call_function("div", wide(count + 2) * F.lit(UNIT).cast("decimal(10,0)"), wide(total + 2 * terms))
    return F.when(terms > 0, 1 + part).otherwise(F.lit(1))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """The part of every pair's divergence that comes from one block of terms.

    Each row of ``table`` is a source: its probability of an ``unused`` term, and the
    ``places`` and ``values`` (probabilities) of the terms that it uses.
    """
    table = table.sort_by("source")
    p = np.repeat(table["unused"].to_numpy()[:, None], table["width"][0].as_py(), axis=1)
    for row, (places, values) in enumerate(zip(table["places"].to_pylist(), table["values"].to_pylist())):
        p[row, places or []] = values or []
    pairs = [(row, other) for row in range(len(p)) for other in range(row)]
    values = [int(((p[a] - p[b]) ** 2 // (p[a] + p[b])).sum()) for a, b in pairs]
    name = lambda rows: table["source"].take(pa.array(rows, pa.int64()))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(pairs), pa.string()), "a": name([a for a, _ in pairs]),
                     "b": name([b for _, b in pairs]), "value": pa.array(values, pa.int64())})


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How every source of a language differs from the others, and by which terms.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is another
    source of the language and value the divergence of the two.  In part ``term``, item is
    one of the ``top_terms`` terms that the source uses more than its language does, and
    value the term's share of the divergence from the language as a whole.  Ranks count from
    the largest value; equal values rank by item.

    A null lang, source or text counts as ''.  A source without terms is compared like any
    other.  In a language without terms all sources are equal.
    """
    counts = count_terms(docs, least_docs).checkpoint()
    vocabulary = counts.groupBy("lang").agg(F.max("place").alias("last"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
               .join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
                       (F.coalesce("last", F.lit(-1)) + 1).alias("terms")).checkpoint())

    used = counts.join(sources.drop("lang_total"), ["lang", "source"]).withColumn("p", _probability(F.col("count"), F.col("total"), F.col("terms")))
    block = F.floor(F.col("place") / BLOCK_TERMS).cast("int")
    rows = (used.groupBy("lang", "source", block.alias("block"))
            .agg(F.collect_list(F.struct((F.col("place") % BLOCK_TERMS).alias("place"), "p")).alias("used"))
            .select("lang", "source", "block", F.col("used.place").alias("places"), F.col("used.p").alias("values")))
    blocks = sources.select("lang", "source", "terms", _probability(F.lit(0), F.col("total"), F.col("terms")).alias("unused"),
                            F.explode(F.sequence(F.lit(0), F.greatest(F.floor((F.col("terms") - 1) / BLOCK_TERMS), F.lit(0)).cast("int"))).alias("block"))
    pairs = (blocks.withColumn("width", F.least(F.col("terms") - F.col("block") * BLOCK_TERMS, F.lit(BLOCK_TERMS)))
             .join(rows, ["lang", "source", "block"], "left").groupBy("lang", "block")
             .applyInArrow(_compare, "lang string, a string, b string, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "value", both.alias("sides")).select("lang", "sides.*", "value").withColumn("rank", rank)

    whole = (counts.groupBy("lang", "place").agg(F.sum("count").alias("count")).join(vocabulary, "lang")
             .select("lang", "place", _probability(F.col("count"), F.col("lang_total"), F.col("last") + 1).alias("q")))
    telling = (used.join(whole, ["lang", "place"]).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", rank).where(F.col("rank") <= top_terms))
    columns = lambda part, name: part.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(telling, "term"))
