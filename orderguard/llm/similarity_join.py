"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard
index of 0.8 or more.  The search itself is T-occurrence search over inverted lists
(``linked_pairs``): a document must occur on T of a query's lists, so the short lists
are merged and only the documents found there are looked up on the long ones.

So that no task holds the index of a whole corpus, documents are first dealt into
families that can be searched apart:

1. Equal sets count as one document.
2. Documents that share a band of minimum hashes are one family.  Near copies meet
   here, and each family is searched in blocks of bounded size.
3. Whatever links across families must share 80 % of its shingles with other
   families.  One pass over the postings of all documents finds the few documents
   for which that may hold, and these are searched as well.

Step 3 makes the join exact: minimum hashes only decide where a link is found.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.llm.components import connected_components
from orderguard.llm.frames import partitions, prepare, sized
from orderguard.llm.word_hashes import batch_slices, mix, shingle_sets

BANDS, BAND_ROWS = 16, 3
#: Documents of one search task come from at most two blocks of about this size.
BLOCK_DOCS = 2048
#: Weighs merging a list against probing it when lists are divided into short and long.
PROBE_COST = 0.1
#: Shingles that one task of the pass over all postings holds, about.
BUCKET_SHINGLES = 4_000_000
#: Of these, about so many are sorted at once.
SORTED_KEYS = 1 << 19
#: Bytes of text whose shingles are made at once.
SLICE_BYTES = 2 << 20
_SEVERAL = 0xFFFF

_keys = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _starts(owners: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch, "text", SLICE_BYTES):
            owners, shingles = shingle_sets(part.column("text"))
            at = _starts(owners)
            rows = owners[at]
            sizes = np.bincount(owners, minlength=part.num_rows)
            columns = np.zeros((2 + BANDS, part.num_rows), np.uint64)
            if len(at):
                for k in range(2):
                    columns[k, rows] = np.add.reduceat(mix(shingles * _keys[k]), at)
                for band in range(BANDS):
                    key = np.full(len(at), band, np.uint64)
                    for k in range(BAND_ROWS):
                        key = mix(key + np.minimum.reduceat(shingles * _keys[2 + band * BAND_ROWS + k], at))
                    columns[2 + band, rows] = key
            bands = pa.FixedSizeListArray.from_arrays(pa.array(columns[2:].T.ravel().view(np.int64)), BANDS)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(columns[0].view(np.int64)),
                 pa.array(columns[1].view(np.int64)), bands.cast(pa.list_(pa.int64()))],
                names=["id", "n_shingles", "print1", "print2", "bands"])


def linked_pairs(ids: np.ndarray, sides: np.ndarray, owners: np.ndarray, shingles: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents of a task which linked documents connect.

    ``owners`` and ``shingles`` are the sets, sorted by owner; an owner indexes ``ids``
    and ``sides``.  With two sides, only pairs across them are searched.  A pair whose
    documents are connected already is not looked at again.
    """
    m = len(ids)
    size = np.bincount(owners, minlength=m)
    _, lists = np.unique(shingles, return_inverse=True)
    postings = np.sort(lists * m + owners)
    length = np.bincount(lists)
    first = np.append(0, np.cumsum(length))
    members = postings % m
    bounds = np.append(0, np.cumsum(size))
    group, links, two = np.arange(m), [], sides.min() != sides.max()
    for x in range(m):
        need = -(-4 * size[x] // 5)
        own = lists[bounds[x]:bounds[x + 1]]
        own = own[length[own] > 1]
        if not size[x] or len(own) < need:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        skipped = min(int(need / (PROBE_COST * np.log2(length[own[-1]]) + 1)), need - 1)
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        runs = length[short]
        at = np.repeat(first[short] - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
        seen = np.bincount(members[at], minlength=m)
        fit = (seen >= need - skipped) & (group != group[x]) & (5 * size >= 4 * size[x]) & (4 * size <= 5 * size[x])
        fit[:x] = False
        found = np.flatnonzero(fit & (sides != sides[x]) if two else fit)
        for part in np.array_split(found, len(found) // 512 + 1):
            part = part[group[part] != group[x]]
            if not len(part):
                continue
            wanted = long[:, None] * m + part
            place = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            common = seen[part] + (postings[place] == wanted).sum(axis=0)
            for y in part[100 * common >= 80 * (size[x] + size[part] - common)]:
                if group[y] != group[x]:
                    links.append((int(ids[x]), int(ids[y])))
                    group[group == group[y]] = group[x]
    return links


def _search(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    links = []
    if table.num_rows > 1:
        owners, shingles, done = [], [], 0
        # Texts of more than 2 GB stay in several batches.
        for part in (part for batch in table.to_batches() for part in batch_slices(batch, "text", SLICE_BYTES)):
            o, s = shingle_sets(part.column("text"))
            owners.append(o + done)
            shingles.append(s)
            done += part.num_rows
        links = linked_pairs(table["id"].to_numpy(), table["block"].to_numpy(),
                             np.concatenate(owners), np.concatenate(shingles))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _search_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) within each group of ``members`` (id, grp), searched in pairs of blocks."""
    blocks = members.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("n_blocks"), F.count("*").alias("n"))
    tasks = (members.join(blocks.where("n > 1"), "grp")
             .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("id", "grp", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .checkpoint())
    return (docs.join(sized(tasks), "id").groupBy("grp", "low", "high")
            .applyInArrow(_search, "a long, b long").checkpoint())


def _pack(values: np.ndarray) -> bytes:
    """Compressed byte planes of unsigned 64-bit values; small or slowly changing ones take little room."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _length(data: bytes) -> int:
    return int.from_bytes(data[:8], "little")


def _unpack(data: bytes) -> np.ndarray:
    n = _length(data)
    planes = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def _runs_of_several(keys: np.ndarray, families: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys start, and for each entry whether its run holds several families."""
    at = _starts(keys)
    several = np.minimum.reduceat(families, at) != np.maximum.reduceat(families, at)
    return at, np.repeat(several, np.diff(np.append(at, len(keys))))


def _shared_keys(keys: np.ndarray, families: np.ndarray) -> np.ndarray:
    """For each entry whether several families have its key.

    Sorts one range of keys after the other, so that memory hardly exceeds the two arrays.
    """
    shared = np.zeros(len(keys), bool)
    if not len(keys):
        return shared
    low, high, n_ranges = int(keys.min()), int(keys.max()), len(keys) // SORTED_KEYS + 1
    range_of = lambda k: np.uint64(low + (high - low) * k // n_ranges)
    for k in range(n_ranges):
        within = keys >= range_of(k)
        within &= keys < range_of(k + 1) if k + 1 < n_ranges else True
        rows = np.flatnonzero(within)
        rows = rows[np.argsort(keys[rows])]
        if len(rows):
            shared[rows] = _runs_of_several(keys[rows], families[rows])[1]
    return shared


def _postings(n_buckets: int):
    """Deal the postings of each slice of documents to buckets by shingle.

    A shingle that several families of the slice hold is settled here: its documents
    get their credit, and one mark goes out for all of them.
    """
    shift = np.uint64(max(0, 24 - n_buckets.bit_length()))
    edges = np.array([(b << 64) // n_buckets for b in range(1, n_buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text", SLICE_BYTES):
                owners, shingles = shingle_sets(part.column("text"))
                if not len(owners):
                    continue
                ids, families = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "family"))
                order = np.argsort(shingles)
                shingles, owners = shingles[order], owners[order]
                at, several = _runs_of_several(shingles, families[owners])
                credit = np.bincount(owners[several], minlength=len(ids))
                keep = ~several
                owners = np.where(several, _SEVERAL, owners)
                keep[at] = True
                shingles, owners = shingles[keep], owners[keep]
                cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [len(shingles)]))
                head = _pack(ids.view(np.uint64)), _pack(families.view(np.uint64) ^ ids.view(np.uint64))
                # Credits settled here pass through a bucket below 0, another one for each slice.
                rows = [(-1 - zlib.crc32(head[0]) % n_buckets, _pack(credit), b"", *head)]
                for b in range(n_buckets):
                    s = slice(cuts[b], cuts[b + 1])
                    if s.start < s.stop:
                        rows.append((b, _pack(np.diff(shingles[s] >> shift, prepend=np.uint64(0))), _pack(owners[s]), *head))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
                    names=["bucket", "keys", "owners", "ids", "families"])

    return run


def _credits(key: tuple, table: pa.Table) -> pa.Table:
    """Per slice, by how much each document's shingles shared between families outweigh its others in the bucket."""
    blobs = [[x for x in c.to_pylist()] for c in table.select(["keys", "owners", "ids", "families"]).columns]
    if key[0].as_py() < 0:
        credits = blobs[0]
    else:
        n = sum(_length(k) for k in blobs[0])
        keys, family, owners, at = np.empty(n, np.uint64), np.empty(n, np.int64), [], 0
        for k, o, i, f in zip(*blobs):
            i = _unpack(i)
            f = np.append((_unpack(f) ^ i).view(np.int64), -1)
            o = _unpack(o).astype(np.uint16)
            o[o == _SEVERAL] = len(i)
            owners.append(o)
            to = at + len(o)
            np.cumsum(_unpack(k), out=keys[at:to])
            family[at:to] = f[o]
            at = to
        shared = _shared_keys(keys, family)
        cuts = np.cumsum([0] + [len(o) for o in owners])
        credits = [_pack(np.bincount(o, np.where(shared[a:b], 1, -1)).astype(np.int64)) for o, a, b in zip(owners, cuts, cuts[1:])]
    return pa.table({"slice": pa.array([hashlib.blake2b(i, digest_size=16).digest() for i in blobs[2]], pa.binary()),
                     "ids": pa.array(blobs[2], pa.binary()), "credit": pa.array(credits, pa.binary())})


def _credits_of_slice(table: pa.Table) -> pa.Table:
    """The documents of a slice whose shared shingles outweigh the others over all buckets."""
    ids = _unpack(table["ids"][0].as_py()).view(np.int64)
    credit = np.zeros(len(ids) + 1, np.int64)
    for packed in table["credit"].to_pylist():
        part = _unpack(packed).view(np.int64)
        credit[:len(part)] += part
    keep = np.flatnonzero(credit[:-1] > 0)
    return pa.table({"id": pa.array(ids[keep], pa.int64()), "credit": pa.array(credit[keep], pa.int64())})


def shingle_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_shingles, and component_id, the smallest id reachable by links.

    Ids are non-negative whole numbers.  Rows that share an id count as one document
    in the graph and each keep a row.  A row without an id links with nothing and has
    no component.  A text that is null or has no word has no shingle and no link.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = docs.mapInArrow(
        _signatures, "id long, n_shingles long, print1 long, print2 long, bands array<long>").checkpoint()
    known = docs.where("id is not null")

    classes = (signatures.where("id is not null and n_shingles > 0").groupBy("print1", "print2", "n_shingles")
               .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.any_value("bands").alias("bands")))
    classes = classes.checkpoint()
    copies = (signatures.where("id is not null").join(classes.where("first < last").drop("bands", "last"),
                                                      ["print1", "print2", "n_shingles"])
              .where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct().checkpoint())

    # Copies of one text hang on its first document, and only that one is compared with others.
    # An id with several texts may hang on several documents; its links stay in the graph.
    hung = (copies.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("last")).where("b = last")
            .join(classes.select(F.col("first").alias("a")), "a", "left_anti").select(F.col("a").alias("id"), F.col("b").alias("leader")).checkpoint())
    others = copies.join(hung.select(F.col("id").alias("a")), "a", "left_anti").checkpoint()

    banded = classes.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    near = (banded.join(leaders.drop("last"), "band").where("id > leader")
            .select(F.col("id").alias("a"), F.col("leader").alias("b")))
    families = connected_components(others.unionByName(near))
    copied = copies.select(F.col("a").alias("id")).distinct().withColumn("copied", F.lit(True))
    labels = families.join(copied, "id", "full_outer").checkpoint()
    members = labels.where("copied is null").select("id", F.col("component").cast("string").alias("grp"))
    links = _search_groups(known, members)

    n_shingles = signatures.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    n_buckets = max(partitions(spark), -(-n_shingles // BUCKET_SHINGLES))
    credits = (known.join(sized(labels), "id", "left").where("copied is null")
               .select("id", "text", F.coalesce("component", "id").alias("family"))
               .mapInArrow(_postings(n_buckets), "bucket int, keys binary, owners binary, ids binary, families binary")
               .groupBy("bucket").applyInArrow(_credits, "slice binary, ids binary, credit binary")
               .groupBy("slice").applyInArrow(_credits_of_slice, "id long, credit long")
               .groupBy("id").agg(F.sum("credit").alias("credit")))
    sizes = signatures.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    across = (credits.join(sizes, "id").where("10 * credit >= 6 * n_shingles")
              .withColumn("class", F.floor(F.log("n_shingles") / F.log(F.lit(1.25))))
              .select("id", F.explode(F.array("class", F.col("class") + 1)).alias("class"))
              .select("id", F.concat(F.lit("size "), F.col("class")).alias("grp")))
    links = links.unionByName(_search_groups(known, across))

    components = connected_components(others.unionByName(links)).withColumnRenamed("id", "leader")
    return (signatures.join(hung, "id", "left").withColumn("leader", F.coalesce("leader", "id")).join(components, "leader", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "leader").alias("component_id")))
