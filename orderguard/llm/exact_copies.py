"""Exact copies of texts, found by naming blocks.

Texts are equal when they are identical after every run of white space (space and the
control characters 9 to 13) became one space.  Each text is cut into blocks of a fixed
number of bytes.  All distinct blocks are sorted, and a block's place is its name.  Then
adjacent pairs of names are named in the same way, which halves every document's row of
names, until one name is left.  Equal names mean equal texts: no name rests on a hash.

Hashes only carry names back to the documents, so that each block's text is shuffled once.
Before they do, all distinct blocks are checked to have different hashes; otherwise other
hashes are taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.llm.frames import let, prepare

BLOCK_BYTES = 4096


def one_space(text: Column) -> Column:
    """A text with every run of white space made one space; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_blocks(text: Column, size: int = BLOCK_BYTES) -> Column:
    """The blocks of a text, at least one; the last may be shorter."""
    start = lambda data: F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    return let(text.cast("binary"), lambda data: F.transform(start(data), lambda at: F.substring(data, at + 1, F.lit(size))))


def _prints(block: Column, attempt: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * attempt), block).alias("print1"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("print2"))


def _named(distinct: DataFrame, *order: str) -> DataFrame:
    """Number the rows in the order of ``order``, within partitions made by hash.

    The checkpoint keeps the numbers when an executor is lost.
    """
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _cut_and_named(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with the hashes of their blocks, and the name of each hash."""
    attempt = 0
    while True:
        blocks = docs.select(F.explode(text_blocks(F.col("_text"), size)).alias("block"))
        names = _named(blocks.select("block", F.inline(F.array(_prints(F.col("block"), attempt)))).distinct(), "block")
        names = names.select("print1", "print2", "name").checkpoint()
        if names.groupBy("print1", "print2").count().where("count > 1").isEmpty():
            break
        attempt += 1
    rows = docs.withColumn("_prints", F.transform(text_blocks(F.col("_text"), size), lambda block: _prints(block, attempt)))
    return rows.drop("_text").withColumn("_row", F.monotonically_increasing_id()).checkpoint(), names


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``, with keep_id, group_size and kept.

    ``keep_id`` is the smallest id among the rows with an equal text, ``group_size`` their
    number, and ``kept`` is true for exactly one of them: a row with that id.  Where several
    rows have that id, one of them stays.  An id that is null counts as larger than any
    other; a text that is null counts as empty.  An empty table gives an empty result.

    The text is left out and all other columns are carried along, except any named keep_id,
    group_size or kept.
    """
    prepare(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, id_column, "keep_id", "group_size", "kept")]
    rows, names = _cut_and_named(docs.select(
        F.col(id_column).alias("_id"), F.struct(*others, F.lit(0).alias("_none")).alias("_others"), one_space(F.col(text_column)).alias("_text")), block_bytes)

    # (_row, n, at, name): document _row has n names left, and this one stands at place at.
    left = (rows.select("_row", F.size("_prints").alias("n"), F.posexplode("_prints").alias("at", "print"))
            .select("_row", "n", "at", "print.*").join(names, ["print1", "print2"]).select("_row", "n", "at", "name").checkpoint())
    done, halvings = [], 0
    while True:
        done.append(left.where("n = 1").select("_row", F.lit(halvings).alias("halvings"), "name"))
        left = left.where("n > 1")
        if left.isEmpty():
            break
        second = F.col("at") % 2 == 1
        pairs = (left.groupBy("_row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("at") / 2).cast("int").alias("at"))
                 .agg(F.max(F.when(~second, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("b")))
        names = _named(pairs.select("a", "b").distinct(), "a", "b").checkpoint()
        left = pairs.join(names, ["a", "b"]).select("_row", "n", "at", "name").checkpoint()
        halvings += 1

    named = rows.drop("_prints").join(reduce(DataFrame.unionByName, done), "_row").checkpoint()
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    groups = named.groupBy("halvings", "name").agg(first.alias("first"), F.count("*").alias("group_size"))
    return named.join(groups, ["halvings", "name"]).select(
        F.col("_id").alias(id_column), "_others.*", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("first.row") == F.col("_row")).alias("kept")).drop("_none")
