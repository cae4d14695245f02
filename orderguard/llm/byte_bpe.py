"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Texts are split into pre-tokens.  A slice of documents becomes the list of its
distinct words and, for every position, the number of the word there.  The words of
all slices are shuffled by word, so that each is encoded once in the whole corpus;
its ids return to the slices that hold it, where the texts are put together by
position.  Only distinct words and word numbers travel, never one row per position.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.llm.frames import partitions
from orderguard.llm.word_hashes import batch_slices

#: The split pattern of the rank files: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 16 << 20
#: Words are dealt to one bucket for every so many bytes of text, or to more where Spark shuffles into more partitions.
BUCKET_BYTES = 256 << 20
_CODEC = "zstd"


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their rank, which is the token's id, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def _pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, _CODEC, asbytes=True)


def _unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec=_CODEC, asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    return _pack(np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes())


def _values(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_unpack(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


SLICE_SCHEMA = ("slice string, doc_ids binary, has_id binary, lengths binary, numbers binary, "
                "buckets array<int>, words array<binary>, word_lengths array<binary>")


def _slices_of_words(n_buckets: int):
    """One row per slice of documents: its texts as word numbers, its distinct words by bucket."""
    import regex

    split = regex.compile(SPLIT_PATTERN).findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text", SLICE_BYTES):
                numbers: dict[str, int] = defaultdict(count().__next__)
                texts = [np.fromiter(map(numbers.__getitem__, split(t.as_py() or "")), np.uint32) for t in part.column("text")]
                words = [w.encode() for w in numbers]
                # Words are numbered anew by bucket, so that ids come back in the order of the numbers.
                bucket = np.array([zlib.crc32(w) % n_buckets for w in words], np.int64)
                order = np.argsort(bucket, kind="stable")
                renumbered = np.empty(len(words), np.uint32)
                renumbered[order] = np.arange(len(words), dtype=np.uint32)
                cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                filled = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
                dealt = [[words[i] for i in order[cuts[b]:cuts[b + 1]]] for b in filled]
                doc_ids = part.column("id")
                plain = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).tobytes()
                has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes()
                codes = renumbered[np.concatenate([*texts, np.zeros(0, np.uint32)])] if words else np.zeros(0, np.uint32)
                row = [np.array([len(t) for t in texts], np.int64).tobytes(), _planes(codes), filled,
                       [_pack(b"".join(ws)) for ws in dealt], [_planes(np.array([len(w) for w in ws])) for ws in dealt]]
                # Slices are named by their content, which a task that runs again repeats.
                name = hashlib.sha256(b"/".join([plain, has_id, row[0], row[1], *row[3], *row[4]])).hexdigest()
                row = [name, plain, has_id, *row]
                types = [pa.string()] + [pa.binary()] * 4 + [pa.list_(pa.int32())] + [pa.list_(pa.binary())] * 2
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                                 names=[x.split()[0] for x in SLICE_SCHEMA.split(", ")])

    return run


def _words_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.select(["slice", "buckets", "words", "word_lengths"]).to_pylist():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["slice"]] * len(row["buckets"]), pa.string()), pa.array(row["buckets"], pa.int32()),
                 pa.array(row["words"], pa.binary()), pa.array(row["word_lengths"], pa.binary())],
                names=["slice", "bucket", "words", "lengths"])


def _encode_bucket(ranks_file: bytes):
    """Encode each distinct word of a bucket once and answer every slice in its own order of words."""
    def run(table: pa.Table) -> pa.Table:
        import tiktoken

        # One piece per word: the pattern takes whatever it is given.
        encode = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_file), special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        ids, sizes = [], []
        for words, lengths in zip(table["words"].to_pylist(), table["lengths"].to_pylist()):
            words, ends = _unpack(words), np.cumsum(_values(lengths), dtype=np.int64).tolist()
            flat, size, at = [], [], 0
            for end in ends:
                word, at = words[at:end], end
                got = known.get(word)
                if got is None:
                    got = known[word] = encode(word.decode())
                flat += got
                size.append(len(got))
            ids.append(_planes(np.array(flat)))
            sizes.append(_planes(np.array(size)))
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "ids": pa.array(ids, pa.binary()), "sizes": pa.array(sizes, pa.binary())})

    return run


def _reassemble(ranks_file: bytes, keep_texts: bool):
    """Put the ids of each text together by position, and decode them by the table of token bytes."""
    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        token = {rank: data for data, rank in read_ranks(ranks_file).items()}.__getitem__
        # Slices of equal content share a name, and their answers are equal too.
        answers = {r["bucket"]: r for r in words.select(["bucket", "ids", "sizes"]).to_pylist()}
        answers = [answers[b] for b in sorted(answers)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(_values(r["ids"]) for r in answers)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(_values(r["sizes"]).astype(np.int64) for r in answers)])
        firsts = np.cumsum(sizes) - sizes
        columns = [[] for _ in range(6)]
        for row in docs.select(["doc_ids", "has_id", "lengths", "numbers"]).to_pylist():
            numbers, end = _values(row["numbers"]), 0
            for doc, has_id, length in zip(np.frombuffer(row["doc_ids"], np.int64).tolist(), row["has_id"], np.frombuffer(row["lengths"], np.int64).tolist()):
                at = numbers[end:end + length]
                end += length
                n = sizes[at]
                total = np.cumsum(n)
                own = ids[np.repeat(firsts[at] - total + n, n) + np.arange(total[-1] if length else 0)]
                data = b"".join(map(token, own.tolist()))
                for column, value in zip(columns, (
                        doc if has_id else None, len(own), hashlib.sha256(own).hexdigest(), hashlib.sha256(data).hexdigest(),
                        own.view(np.int32) if keep_texts else None, data.decode() if keep_texts else None)):
                    column.append(value)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                        names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, ranks_file: bytes, keep_texts: bool = False,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, digests of its ids and of the decoded bytes.

    With ``keep_texts`` also the ids and the decoded text, else nulls.
    ``ranks_file`` is the content of a rank file.  A null text counts as empty and has
    no ids.  Every row gives one row, also when ids are null or repeated.
    """
    total = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
    n_buckets = max(partitions(docs.sparkSession), -(-total // BUCKET_BYTES))
    whole = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .mapInArrow(_slices_of_words(n_buckets), SLICE_SCHEMA).repartition(n_buckets, "slice"))
    encoded = (whole.mapInArrow(_words_by_bucket, "slice string, bucket int, words binary, lengths binary")
               .groupBy("bucket").applyInArrow(_encode_bucket(ranks_file), "slice string, bucket int, ids binary, sizes binary"))
    return whole.groupBy("slice").cogroup(encoded.groupBy("slice")).applyInArrow(
        _reassemble(ranks_file, keep_texts),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>, decoded string")
