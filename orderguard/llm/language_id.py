"""Language identification by words, backing off to character n-grams.

The model holds, per language, how common its words and the character n-grams of its
words are.  A known word scores by its log frequency in each language.  An unseen word
scores by the mean of its longest n-grams that any language knows.  The language with
the largest sum over the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderguard.llm.word_hashes import slices

UNDETERMINED = "und"
#: Training reads about this many labelled documents of each language.
DOCS_PER_LANGUAGE = 2000
#: Kept per language: so many words, and so many n-grams of each length.
WORDS_PER_LANGUAGE, GRAMS_PER_LENGTH = 30_000, 5_000
LONGEST_GRAM = 5
#: Log10 cost of a word or n-gram that a language lacks and another one knows.
PENALTY = -7.0
#: A worker keeps the scores of so many unseen words, none longer than this; it starts anew beyond that.
KEPT_WORDS, LONGEST_KEPT = 50_000, 40
#: Bytes of text that a worker splits into words at once.
SLICE_BYTES = 2 << 20

_NOT_LETTERS = r"[^\p{L}\p{M}]+"


def fit_language_model(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> dict:
    """Learn a model from rows with a language and a text; others are ignored.

    Languages with more than ``DOCS_PER_LANGUAGE`` documents are sampled by a hash of
    the text.  The model is a few tens of megabytes for a hundred languages.
    """
    labelled = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {"languages": [], "tables": [{} for _ in range(LONGEST_GRAM + 1)], "scores": np.zeros((0, 1), np.float32)}
    share = F.coalesce(*[F.when(F.col("lang") == lang, min(1.0, DOCS_PER_LANGUAGE / n)) for lang, n in sizes.items()])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), _NOT_LETTERS)).alias("gram")).where("gram <> ''")
             .groupBy("lang", "gram").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    grams = words.select("lang", "n", padded.alias("word"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("length")).where("length <= char_length(word)")
    grams = (grams.select("lang", "length", "n", F.explode(F.expr("transform(sequence(1, char_length(word) - length + 1), i -> substr(word, i, length))")).alias("gram"))
             .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))
    counts = words.withColumn("length", F.lit(0)).unionByName(grams)
    rank = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram"))
    kept = (counts.withColumn("rank", rank).where(F.col("rank") <= F.when(F.col("length") == 0, WORDS_PER_LANGUAGE).otherwise(GRAMS_PER_LENGTH))
            .drop("rank").toPandas())
    languages = sorted(sizes)
    kept["score"] = np.log10(kept.n / kept.groupby(["lang", "length"]).n.transform("sum"))
    tables, scores = [], []
    for length in range(LONGEST_GRAM + 1):
        rows = kept[kept.length == length]
        grams, at = np.unique(rows.gram.to_numpy(str), return_inverse=True) if len(rows) else (np.zeros(0, str), np.zeros(0, int))
        part = np.full((len(grams), len(languages)), PENALTY, np.float32)
        part[at, np.searchsorted(languages, rows.lang.to_numpy(str))] = rows.score
        first = sum(map(len, scores))
        tables.append(dict(zip(grams.tolist(), range(first, first + len(grams)))))
        scores.append(part)
    return {"languages": languages, "tables": tables, "scores": np.concatenate(scores)}


def _unseen(word: str, tables: list[dict], scores: np.ndarray) -> np.ndarray | float:
    word = f" {word} "
    for length in range(min(LONGEST_GRAM, len(word)), 0, -1):
        table = tables[length]
        found = [table[g] for g in (word[i:i + length] for i in range(len(word) - length + 1)) if g in table and g != " "]
        if found:
            return scores[found].mean(axis=0)
    return 0.0


def identify_language(docs: DataFrame, model: dict, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language, from 0 to 1.

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    under a model without languages.  Of equally likely languages the alphabetically first
    one wins.  Columns already named lang_pred or score are
    replaced; all rows and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, tables, known_scores = (shared.value[k] for k in ("languages", "tables", "scores"))
        width = max(1, len(languages))
        names = np.array([*languages, UNDETERMINED], object)
        seen: dict[str, int] = {}
        seen_scores = np.zeros((KEPT_WORDS, width), np.float32)
        for texts in arrays:
            answers = []
            for part in slices(texts, SLICE_BYTES):
                lower = pc.utf8_lower(part.cast(pa.large_string()).fill_null(""))
                words = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _NOT_LETTERS, " "))
                coded = words.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                scores = np.zeros((len(distinct), width), np.float32)
                for k, word in enumerate(distinct):
                    row = tables[0].get(word)
                    if row is not None:
                        scores[k] = known_scores[row]
                    elif word in seen:
                        scores[k] = seen_scores[seen[word]]
                    else:
                        scores[k] = _unseen(word, tables, known_scores)
                        if len(word) <= LONGEST_KEPT:
                            if len(seen) == KEPT_WORDS:
                                seen.clear()
                            seen[word] = len(seen)
                            seen_scores[seen[word]] = scores[k]
                codes = coded.indices.to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
                total = np.stack([np.bincount(rows, scores[codes, k], len(part)) for k in range(width)], axis=1)
                letters = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in distinct], bool)
                known = (np.bincount(rows, letters[codes], len(part)) > 0) & (len(languages) > 0)
                odds = 10.0 ** np.maximum(total - total.max(axis=1, keepdims=True), -300)
                answers.append(pa.StructArray.from_arrays(
                    [pa.array(names[np.where(known, total.argmax(axis=1), len(languages))], pa.string()),
                     pa.array(np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0))], names=["lang_pred", "score"]))
            yield pa.concat_arrays(answers)

    answer = docs.drop("lang_pred", "score").withColumn("_answer", predict(F.col(text_column)))
    return answer.select("*", "_answer.lang_pred", "_answer.score").drop("_answer")
