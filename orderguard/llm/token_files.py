"""Corpora as files of packed token ids, in order of document id.

``write_token_files`` encodes texts with a tokenizer file and stores the ids of runs
of documents in Simple-8b form (``packed_ids``), one run per row of a Parquet table.
Parquet gives the binary runs atomic commits and a place on any store that Spark
writes to.  ``read_token_files`` gives the ids of each document and its place in the
whole stream of ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderguard.llm.frames import partitions, sized
from orderguard.llm.word_hashes import batch_slices

END_OF_DOCUMENT = 2
#: Distinct words whose ids a worker keeps; it starts anew beyond that.
KEPT_WORDS = 1_000_000

RUN_SCHEMA = ("part int, run int, doc_ids binary, has_id binary, lengths binary, n_ids long, "
              "words binary, block_words binary, escapes binary, block_escapes binary")


#: Words of letters up to U+00FF and closing ASCII signs: lower case and splitting are plain for them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#|<>-]*)")


class _WordEncoder:
    """Encodes texts with a lower-casing tokenizer that never joins words across white space.

    Each distinct word is encoded once while it is kept.  Plain words skip the
    tokenizer's normalising and splitting, and their parts go straight to its BPE model.
    """

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.ids, self.sizes, self.firsts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(part.translate(self.letters))]).tobytes()
            self.parts[part] = ids
        return ids

    def _learn(self, words: list[str]) -> None:
        new, other = [], []
        for word in words:
            plain = _PLAIN_WORD.fullmatch(word)
            if plain:
                new.append(self._part(plain[1].lower()) + self._part(plain[2]))
            else:
                other.append(len(new))
                new.append(b"")
        for at, encoding in zip(other, self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False)):
            new[at] = array("I", encoding.ids).tobytes()
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(new), np.uint32))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, new), np.int64, len(new)) // 4)
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, number of ids per text)"""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.numbers) > KEPT_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.numbers])
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        numbers = numbers[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.sizes[numbers]
        totals = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.firsts[numbers] - totals[:-1], counts) + np.arange(totals[-1])]
        ends = np.cumsum(per_text)
        return ids, totals[ends] - totals[ends - per_text]


def _packed_runs(tokenizer: bytes, end_id: int):
    from orderguard.llm.packed_ids import pack_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n = None, 0
        for batch in batches:
            for part in batch_slices(batch, "text"):
                encoder = encoder or _WordEncoder(tokenizer)
                ids, lengths = encoder.encode(part.column("text"))
                packed = pack_ids(np.insert(ids, np.cumsum(lengths), end_id))
                doc_ids = part.column("id")
                row = [TaskContext.get().partitionId(), n, doc_ids.fill_null(0).to_numpy(zero_copy_only=False).tobytes(),
                       doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(), (lengths + 1).tobytes(),
                       packed.n_ids, *(x.tobytes() for x in packed[1:])]
                types = [pa.int32()] * 2 + [pa.binary()] * 3 + [pa.int64()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                                 names=[x.split()[0] for x in RUN_SCHEMA.split(", ")])
                n += 1

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = END_OF_DOCUMENT,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end each document with ``end_id``, and write packed runs to a new folder ``path``.

    ``tokenizer`` is the content of a tokenizers-library JSON file for byte-level BPE that
    lower-cases texts and splits them at white space and between letters and signs.  Documents are stored in ascending order of id, those
    without an id first; rows that share an id are ordered by text.  A null or
    empty text has only the end id.
    """
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(partitions(docs.sparkSession), "id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(_packed_runs(tokenizer, end_id), RUN_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from orderguard.llm.packed_ids import PackedIds, unpack_ids

    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(PackedIds(row["n_ids"], np.frombuffer(row["words"], np.uint64),
                                       *(np.frombuffer(row[c], np.uint32) for c in ("block_words", "escapes", "block_escapes"))))
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            has_id = np.frombuffer(row["has_id"], bool)
            offsets = pa.array(np.append(0, ends), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~has_id), pa.array(row["start"] + ends - lengths),
                 pa.array(lengths), pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))],
                names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    Ids over 2**31 - 1 read as negative integers.
    """
    runs = spark.read.parquet(path)
    sizes = runs.select("part", "run", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = (sizes.withColumn("before", F.sum("n_ids").over(Window.partitionBy("part").orderBy("run")) - F.col("n_ids"))
              .join(parts, "part").select("part", "run", (F.col("before") + F.col("part_start")).alias("start")))
    return runs.join(sized(starts), ["part", "run"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
