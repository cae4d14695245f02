"""Rule-based cleaning that judges lines first and documents by what they lose.

A line fails if it is navigation, known boilerplate, or has the punctuation of spam or
tables instead of prose.  Failed lines are removed, and a document that loses too much
of its text is rejected.  A paragraph on one line loses only its boilerplate sentences.  Counts over the whole document come beside it.  Everything
runs on column functions within a row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.llm.frames import let

#: White space that divides words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Lines that pages repeat around their texts.
BOILERPLATE = (r"(?i)\b(licensed under|all rights reserved|terms of (use|service)|privacy policy|accept (all )?cookies|"
               r"enable javascript|subscribe to our newsletter|lorem ipsum)\b")
#: A line of more characters is a paragraph, in which boilerplate is judged by the sentence.
PARAGRAPH_CHARS = 200
#: A line may have so many symbols, exclamation signs and separators for each word.
MOST_SYMBOLS, MOST_EXCLAMATIONS, MOST_SEPARATORS = 0.5, 0.5, 0.4
#: A line of this many words needs a sentence sign.
UNPUNCTUATED_WORDS = 200
#: A document may lose this share of its characters.
MOST_LOST = 0.3
WINDOW = 5


def _removed(text: Column, pattern: str) -> Column:
    """How many characters the matches of a pattern hold."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, short boilerplate or badly punctuated; a line without words passes."""
    words = F.greatest(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    signs = (_removed(line, SYMBOLS) > MOST_SYMBOLS * words) | (_removed(line, "!+") > MOST_EXCLAMATIONS * words)
    navigation = (words > 4) & (F.regexp_count(line, F.lit(r" [|>»›·•] ")) > MOST_SEPARATORS * words / 2)
    # Most lines have no such sign and are too short for the next rule, so their words need no counting.
    marked = F.when(line.rlike(r"[#*$%&|<>!»›·•]"), signs | navigation).otherwise(False)
    endless = F.when(F.char_length(line) < 2 * UNPUNCTUATED_WORDS - 1, False).otherwise(
        ~line.rlike(r"[.,;:!?。،।]") & (words >= UNPUNCTUATED_WORDS))
    return marked | endless | ((F.char_length(line) <= PARAGRAPH_CHARS) & line.rlike(BOILERPLATE))


def without_boilerplate_sentences(line: Column) -> Column:
    """The line without sentences that hold boilerplate; most lines have none and stay as they are."""
    sentences = F.filter(F.split(line, r"(?<=[.!?]) "), lambda s: ~s.rlike(BOILERPLATE))
    return F.when(line.rlike(BOILERPLATE), F.array_join(sentences, " ")).otherwise(line)


def _repeated_words(words: Column) -> Column:
    """Words within windows that occur more than once in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.when(F.size(h) >= WINDOW, F.sequence(F.lit(0), F.size(h) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted; then each start covers up to the next one.
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(p, lambda x, i: F.get(p, i + 1)["h"].eqNullSafe(x["h"]) | F.when(i > 0, F.get(p, i - 1)["h"]).eqNullSafe(x["h"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda s, x: s + x))

    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)).cast("long")


def apply_quality_rules(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with counts, the text without failed lines, and whether its loss is acceptable.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, cleaned_text,
    lost_share (0 to 1) and lines_pass.  A null or empty text has counts of 0, loses
    nothing and passes.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.withColumns({"_text": text, "_lines": F.split(text, "\n"), "_words": F.array_remove(F.split(text, SPACES), "")})
    text, size = F.col("_text"), F.char_length("_text")
    docs = docs.withColumn("_kept", F.transform(F.filter("_lines", lambda line: ~line_fails(line)), without_boilerplate_sentences))
    spoken = F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lost = size - F.aggregate("_kept", F.lit(0), lambda s, line: s + F.char_length(line)) - F.size("_lines") + 1
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _removed(text, SYMBOLS).cast("long"),
        "n_dup_lines": let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "cleaned_text": F.array_join("_kept", "\n"),
        "lost_share": lost / F.greatest(size, F.lit(1)),
        "lines_pass": lost <= MOST_LOST * size,
    }).drop("_text", "_lines", "_words", "_kept")
