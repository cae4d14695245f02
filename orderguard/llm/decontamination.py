"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, units after numbers and capitalised names within a
sentence turn into typed placeholders.  Windows of template words are joined by hash
with those of the benchmark.  Windows that lie at the same distance from an item's start
form one candidate passage, which counts if it is long enough and fills the slots
consistently: what the item repeats, the document must repeat too.  A stretch that is
long enough and word for word the item's own counts whatever the slots around it hold.
Where placeholders are dense, more windows must match, as each says less.  An item
shorter than a window counts only where it stands alone, as whole sentences or lines:
"Yes" is no leak in a text that merely uses the word.
Everything runs on column functions; only windows that occur in the benchmark, and the
keys of documents that have one, are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.llm.frames import let, prepare, sized

WINDOW = 8
#: The windows of a passage with other numbers or names must have so many words each, on average, that are no placeholders.
PLAIN_WORDS = 4
#: A passage of this many words counts, and so does a whole item that is shorter.
PASSAGE_WORDS = 13

UNITS = ("km|m|cm|mm|miles?|feet|foot|inch(?:es)?|kg|g|mg|pounds?|lbs?|tons?|l|ml|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|"
         "months?|years?|dollars?|euros?|cents?|percent|degrees?|meters?|metres?|kilometers?|kilometres?|kilograms?|grams?")
_BREAKS = r"[^\p{L}\p{M}\p{N}]+"
_SENTENCE_ENDS = r"[.!?…。！？।؟۔\r\n]+"


def _plain(text: Column) -> Column:
    """The text with every number as one word of its own."""
    joined = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    return F.regexp_replace(joined, r"(?<=\p{N})(?=\p{L})|(?<=\p{L})(?=\p{N})", " ")


def _template(plain: Column) -> Column:
    """Numbers as 9, units after numbers as 8, names as 7; no other digit is left."""
    numbers = F.regexp_replace(plain, r"\p{N}+", "9")
    units = F.regexp_replace(numbers, rf"(?<=9 )(?:{UNITS})(?![\p{{L}}\p{{M}}])", "8")
    return F.regexp_replace(units, r"(?<=[\p{Ll}789,;] )\p{Lu}[\p{Ll}\p{M}]+", "7")


def _hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(F.lower(text), _BREAKS), lambda w: w != ""),
                       lambda w: F.when(w.isin("7", "8", "9"), w.cast("long")).otherwise(F.xxhash64(w)))


def _is_slot(word: Column) -> Column:
    return word.between(7, 9)


def _places(words: Column) -> Column:
    """Where windows of ``WINDOW`` words start."""
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))


def _hash_at(words: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])


def _sentences(text: Column) -> Column:
    """The word hashes of every sentence or line that has a word."""
    return F.filter(F.transform(F.split(text, _SENTENCE_ENDS), _hashes), lambda s: F.size(s) > 0)


def _short_windows(own: Column, template: Column, lengths: Iterable[int]) -> Column:
    """Windows made of whole sentences, of any of the ``lengths`` in words; all are under ``WINDOW``.

    ``own`` and ``template`` hold the word hashes of each sentence.
    """
    begins = F.filter(F.transform(own, lambda s, i: F.when(F.size(s) < WINDOW, i)), lambda i: i.isNotNull())
    several = lambda sentences, i, n: F.flatten(F.slice(sentences, i + 1, n))
    runs = F.flatten(F.transform(begins, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WINDOW - 1), F.size(own) - i)),
        lambda n: F.struct(i.alias("place"), several(own, i, n).alias("own"), several(template, i, n).alias("template")))))
    return F.transform(F.filter(runs, lambda r: F.size(r["own"]).isin(*lengths)), lambda r: F.struct(
        F.xxhash64(r["template"]).alias("template"), F.xxhash64(r["own"]).alias("own"), r["place"].alias("place"),
        F.get(r["own"], F.lit(0)).alias("first"), F.element_at(r["own"], -1).alias("last"), F.size(r["own"]).alias("length"),
        F.size(F.filter(r["template"], lambda w: ~_is_slot(w))).alias("plain")))


def _windows(table: DataFrame, *columns: str, short: Iterable[int] = (), whole: bool = False) -> DataFrame:
    """One row (hash, template, own, place, first, last, length, plain) per window of ``text``, with the given columns.

    ``template`` and ``own`` are hashes of the window as a template and of its own words,
    and ``hash`` is the one to compare; ``first`` and ``last`` are hashes of the own words
    there.  ``plain`` counts the words that are no placeholders.  Besides windows of
    ``WINDOW`` words there are those of the lengths in ``short`` that consist of whole
    sentences, or, with ``whole``, of the entire text; their places count sentences.
    """
    def windows(own: Column, template: Column) -> Column:
        return F.transform(_places(template), lambda i: F.struct(
            _hash_at(template, i).alias("template"), _hash_at(own, i).alias("own"), i.alias("place"),
            F.get(own, i).alias("first"), F.get(own, i + WINDOW - 1).alias("last"), F.lit(WINDOW).alias("length"),
            F.size(F.filter(F.slice(template, i + 1, WINDOW), lambda w: ~_is_slot(w))).alias("plain")))

    table = table.select(*columns, _plain(F.coalesce("text", F.lit(""))).alias("plain_text"))
    both = lambda split, body: let(split(F.col("plain_text")), lambda own: let(split(_template(F.col("plain_text"))), lambda template: body(own, template)))
    found = both(_hashes, windows)
    if short:
        found = F.concat(found, both((lambda text: F.array(_hashes(text))) if whole else _sentences, lambda own, template: _short_windows(own, template, short)))
    # Placeholders alone say nothing, and a short window has no others beside it to make up for them.
    is_template = F.col("plain") >= F.when(F.col("length") == WINDOW, 1).otherwise(PLAIN_WORDS)
    return (table.select(*columns, F.explode(found).alias("window")).select(*columns, "window.*")
            .withColumn("hash", F.when(is_template, F.col("template")).otherwise(F.col("own"))))


def _with_any_template(docs: DataFrame, templates: DataFrame, short: list[int]) -> DataFrame:
    """The rows of ``docs`` (document, text) with a window whose template occurs in ``templates``.

    Few documents have one, so only these need to be compared closely.
    """
    template = _template(_plain(F.coalesce("text", F.lit(""))))
    hashes = let(_hashes(template), lambda words: F.transform(_places(words), lambda i: _hash_at(words, i)))
    if short:
        hashes = F.concat(hashes, let(_sentences(template), lambda s: F.transform(_short_windows(s, s, short), lambda w: w["template"])))
    found = (docs.select("document", F.explode(hashes).alias("template")).join(sized(templates), "template", "left_semi")
             .select("document").distinct().checkpoint())
    return docs.join(sized(found), "document", "left_semi")


def _longest_run(places: Column) -> Column:
    """How many of the distinct ``places`` follow each other without a gap, at most."""
    none = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))
    grown = lambda s, x: F.when(x == s["last"] + 1, s["run"] + 1).otherwise(1)
    return F.aggregate(F.array_sort(places), none, lambda s, x: F.struct(
        x.alias("last"), grown(s, x).alias("run"), F.greatest(s["longest"], grown(s, x)).alias("longest")))["longest"]


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Tells documents apart whose ids are null or repeated."""
    return F.xxhash64(F.col(id_column), F.lit("/"), F.col(text_column))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: document (see ``document_key``), doc_id, item_id, n_words (of the longest
    passage) and is_exact (whether numbers, names and units are the item's own).
    Equal rows of ``docs`` give one row.  Texts without a word match nothing.  An item
    shorter than ``WINDOW`` words is found only as whole sentences or lines.  An item of
    fewer than ``PLAIN_WORDS`` words besides its numbers, names and units is found only as
    it stands.
    """
    prepare(docs.sparkSession)
    items = benchmark.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    template = _hashes(_template(_plain(F.coalesce("text", F.lit("")))))
    items = items.select("*", F.xxhash64("item_id", "text").alias("item"), F.size(F.filter(template, lambda w: ~_is_slot(w))).alias("item_plain"))
    items = _windows(items, "item", "item_id", "item_plain", short=range(1, WINDOW), whole=True).checkpoint()
    short = sorted(r["length"] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    templates = items.select("template").distinct().checkpoint()
    sizes = items.groupBy("item").agg(F.count("*").alias("n_windows"), F.count_if(F.col("plain") > 0).alias("n_telling"))
    items = items.join(sizes, "item").select(
        "hash", F.col("own").alias("item_own"), "item", "item_id", "item_plain", "n_windows", "n_telling", "length", "plain",
        F.col("place").alias("item_place"), F.col("first").alias("item_first"), F.col("last").alias("item_last"))
    source = docs.select(document_key(id_column, text_column).alias("document"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    fillings = F.array(F.struct(F.col("item_first").alias("item"), F.col("first").alias("own")),
                       F.struct(F.col("item_last").alias("item"), F.col("last").alias("own")))
    source = _with_any_template(source, templates, short)
    hits = (_windows(source, "document", "doc_id", short=short).drop("plain", "length", "template").join(sized(items), "hash")
            .withColumn("shift", F.col("place") - F.col("item_place"))
            .withColumn("hit", F.struct("place", "plain", (F.col("own") == F.col("item_own")).alias("verbatim"), fillings.alias("fillings"))))
    # A shift has one window for each place of the item at most, so these sets are as small as the item.
    passages = (hits.groupBy("document", "doc_id", "item", "item_id", "shift")
                .agg(F.collect_set("hit").alias("hits"), *[F.max(c).alias(c) for c in ("item_plain", "n_windows", "n_telling", "length")])
                .withColumn("firm", F.filter("hits", lambda h: h["verbatim"] | (h["plain"] >= PLAIN_WORDS)))
                .withColumn("least", F.least(F.lit(PASSAGE_WORDS - WINDOW + 1), "n_windows")))

    def consistent(windows: str) -> Column:
        return let(F.array_distinct(F.flatten(F.transform(windows, lambda h: h["fillings"]))),
                   lambda found: F.size(found) == F.size(F.array_distinct(F.transform(found, lambda f: f["item"]))))

    plain = F.aggregate("hits", F.lit(0), lambda n, h: n + F.when(h["verbatim"], WINDOW).otherwise(h["plain"]))
    is_whole = (F.size(F.filter("hits", lambda h: h["plain"] > 0)) == F.col("n_telling")) & (F.col("item_plain") >= PLAIN_WORDS)
    enough = ((F.size("hits") >= F.col("least")) & (plain >= PLAIN_WORDS * F.col("least"))) | is_whole
    verbatim = F.transform(F.filter("hits", lambda h: h["verbatim"]), lambda h: h["place"])
    all_verbatim = F.forall("hits", lambda h: h["verbatim"])
    run = _longest_run(verbatim)
    # Where slots contradict each other, windows dense with them are left out first; then only the item's own words count.
    passage = (F.when(enough & consistent("hits"), F.struct(F.size("hits").alias("n"), all_verbatim.alias("is_exact")))
               .when((F.size("firm") >= F.col("least")) & consistent("firm"), F.struct(F.size("firm").alias("n"), all_verbatim.alias("is_exact")))
               .when(run >= F.col("least"), F.struct(run.alias("n"), F.lit(True).alias("is_exact"))))
    return (passages.select("document", "doc_id", "item_id", "length", passage.alias("passage")).where("passage is not null")
            .groupBy("document", "doc_id", "item_id")
            .agg(F.max(F.col("passage.n") + F.col("length") - 1).alias("n_words"), F.max("passage.is_exact").alias("is_exact")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; all their columns are kept."""
    found = find_benchmark_passages(docs, benchmark).select("document").distinct().checkpoint()
    return docs.withColumn("_document", document_key()).join(
        sized(found.withColumnRenamed("document", "_document")), "_document", "left_anti").drop("_document")
