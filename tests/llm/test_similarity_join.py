"""Similar documents against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from orderguard.llm import similarity_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {k: shingles(t) for k, t in docs}
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {(k, len(sets[k]), component[k]) for k in sets}


def invented_docs():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "ÜNÏ", "x y"]
    docs = []
    for group in range(14):
        text = [draw.choice(words) for _ in range(draw.choice([3, 5, 30, 80, 400]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            docs.append(draw.choice([" ", "\n", " \t"]).join(copy))
    docs += [docs[0], docs[0].upper(), None, "", " \n", "a", "A", "a b c d", "a b c d e", "a b c d e f"]
    return list(enumerate(docs))


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_DOCS", 4)
    docs = invented_docs()
    rows = spark.createDataFrame([(k, t, "x", -1) for k, t in docs], "doc_id long, text string, id string, n_shingles int")
    got = {tuple(r) for r in similarity_join.shingle_components(rows.repartition(5)).collect()}
    assert got == brute_force(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert similarity_join.shingle_components(spark.createDataFrame([], schema)).collect() == []
    same = "one two three four five six"
    rows = [(None, same), (4, same), (4, same), (9, same), (2, None)]
    got = sorted(map(tuple, similarity_join.shingle_components(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, None), (4, 2, 4), (4, 2, 4), (9, 2, 4), (2, 0, 2)], key=str)


def test_search_reads_all_batches_of_a_table():
    class InSeveralBatches:
        """Acts like a table with too much text for one batch."""

        def __init__(self, table):
            self.table = table

        def combine_chunks(self):
            return self.table

    text = "the house is near the river and people walk there every day"
    batch = lambda *ids: pa.table({"id": pa.array(ids, pa.int64()), "block": pa.array([0] * len(ids), pa.int32()), "text": [text] * len(ids)})
    table = pa.concat_tables([batch(1), batch(2, 3)])
    links = similarity_join._search(InSeveralBatches(table)).to_pydict()
    assert set(links["a"] + links["b"]) == {1, 2, 3}


def test_credits_of_a_bucket_take_little_more_memory_than_its_postings():
    rng, slices, n, n_docs = np.random.default_rng(3), 16, 1 << 17, 500
    ids = np.arange(slices * n_docs).reshape(slices, n_docs)
    families = ids // 2 * 2 % 1500
    keys = np.sort(rng.integers(1 << 43, (1 << 43) + slices * n, (slices, n)).astype(np.uint64), axis=1)
    owners = rng.integers(0, n_docs, (slices, n))
    pack = lambda rows: pa.array([similarity_join._pack(row.view(np.uint64)) for row in rows], pa.binary())
    table = pa.table({"bucket": pa.array([0] * slices, pa.int32()), "keys": pack(np.diff(keys, prepend=np.uint64(0))),
                      "owners": pack(owners), "ids": pack(ids), "families": pack(families ^ ids)})
    tracemalloc.start()
    try:
        credits = similarity_join._credits((pa.scalar(0, pa.int32()),), table)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 64 * slices * n

    family = np.take_along_axis(families, owners, axis=1)
    _, place = np.unique(keys.ravel(), return_inverse=True)
    low, high = np.full(place.max() + 1, 1 << 60), np.zeros(place.max() + 1, np.int64)
    np.minimum.at(low, place, family.ravel())
    np.maximum.at(high, place, family.ravel())
    worth = np.where(low < high, 1, -1)[place].reshape(slices, n)
    for k, packed in enumerate(credits["credit"].to_pylist()):
        assert np.array_equal(similarity_join._unpack(packed).view(np.int64), np.bincount(owners[k], worth[k]))
