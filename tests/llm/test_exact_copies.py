"""Exact copies against a comparison of whole texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orderguard.llm import exact_copies

SCHEMA = "doc_id long, text string, keep_id string, name int"


def invented_docs():
    draw = random.Random(4)
    texts = ["".join(draw.choice("ab é") for _ in range(draw.choice([1, 7, 8, 9, 40, 300]))) for _ in range(40)]
    texts += [t.replace(" ", "\n\t ") for t in texts[:20]] + texts[10:30] + [texts[-1] + "a", texts[-1] + " ", texts[-1][:-1]]
    texts += [None, "", None, " ", "\n", " ", "a" * 8, "a" * 16, "a" * 17, "A" * 8, "same"] + ["same"] * 60
    draw.shuffle(texts)
    return list(enumerate(texts))


def expected(docs):
    groups = {}
    for k, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    return {(k, min(ids), len(ids), k == min(ids)) for ids in groups.values() for k in ids}


def found(rows, **options):
    marked = exact_copies.mark_exact_copies(rows, **options)
    return [tuple(r) for r in marked.select("doc_id", "keep_id", "group_size", "kept").collect()]


@pytest.mark.parametrize("block_bytes", [8, exact_copies.BLOCK_BYTES])
def test_groups_equal_comparison_of_texts(spark, block_bytes):
    docs = invented_docs()
    rows = spark.createDataFrame([(k, t, "x", 3) for k, t in docs], SCHEMA).repartition(5)
    got = found(rows, block_bytes=block_bytes)
    assert len(got) == len(docs) and set(got) == expected(docs)


def test_blocks_with_equal_hashes_stay_apart(spark, monkeypatch):
    prints = exact_copies._prints
    attempts = []

    def weak_at_first(block, attempt):
        attempts.append(attempt)
        zero = F.lit(0).cast("long")
        return prints(block, attempt) if attempt else F.struct(zero.alias("print1"), zero.alias("print2"))

    monkeypatch.setattr(exact_copies, "_prints", weak_at_first)
    docs = invented_docs()
    assert set(found(spark.createDataFrame([(k, t, "x", 3) for k, t in docs], SCHEMA))) == expected(docs)
    assert set(attempts) == {0, 1}


def test_odd_rows_have_defined_results(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    rows = [(None, "a", None, 1), (5, "a", None, 2), (5, "a", None, 2), (7, "a", None, 3), (None, "b", None, 4), (5, "c", None, 5)]
    marked = exact_copies.mark_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert marked.columns == ["doc_id", "name", "keep_id", "group_size", "kept"]
    got = sorted((tuple(r) for r in marked.collect()), key=str)
    assert [r[:4] for r in got] == sorted([(None, 1, 5, 4), (5, 2, 5, 4), (5, 2, 5, 4), (7, 3, 5, 4), (None, 4, None, 1), (5, 5, 5, 1)], key=str)
    assert sorted(r[1] for r in got if r[4]) == [2, 4, 5]
