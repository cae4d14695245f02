"""A quality score for documents by attention-based multiple-instance learning.

Only whole documents are labelled, but what makes one bad may fill a small part of it.
So a document is a bag of passages.  Every passage is encoded, a gated attention layer
learns from the document labels how much each passage counts, and the document is
scored by the weighted sum of its encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.llm.word_hashes import hash_words, slices, text_bytes

#: Training reads about this many labelled documents.
TRAINING_DOCS = 6000
#: A passage has this many bytes, the last of a text fewer; so a short bad part weighs the same in long texts.
PASSAGE_BYTES = 400
ENCODED, ATTENTION, STEPS, BATCH, RATE = 24, 12, 1500, 256, 0.01

#: Kinds of bytes: letters, digits, white space, sentence signs and other signs.  Bytes over 127 count as lower case.
_KIND = np.full(256, 0, np.int64)
for _kind, _signs in enumerate(["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:'\"()-", "!?", "#*$%&", "|<>[]{}/\\_=+~^@`"]):
    _KIND[[ord(c) for c in _signs]] = _kind
_KINDS = 10
FEATURES = _KINDS * _KINDS + 2


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, features) of every passage; an empty or null text has one passage of zeros.

    Features are how often each pair of neighbouring kinds of bytes occurs, how many
    words repeat one of the same text, and how long words are.  They depend on nothing
    but the text itself.
    """
    data, offsets = text_bytes(texts)
    length = np.diff(offsets)
    passages = np.maximum(1, -(-length // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    owners = np.repeat(np.arange(len(length)), passages)
    begins = offsets[:-1][owners] + (np.arange(len(owners)) - first[owners]) * PASSAGE_BYTES
    counts = np.diff(np.append(begins, offsets[-1]))
    at = np.repeat(np.arange(len(owners)), counts)
    kinds = _KIND[data]
    pairs = kinds[:-1] * _KINDS + kinds[1:]
    inside = np.ones(len(data), bool)
    inside[offsets[1:][length > 0] - 1] = False
    inside = inside[:-1]
    features = np.zeros((len(owners), FEATURES), np.float32)
    features[:, :-2] = np.bincount(at[:-1][inside] * _KINDS ** 2 + pairs[inside], minlength=len(owners) * _KINDS ** 2).reshape(len(owners), -1)
    features[:, :-2] /= np.maximum(1, counts)[:, None]
    rows, words = hash_words(data, offsets)
    whole = np.flatnonzero(rows[:-2] == rows[2:])
    if len(words):
        # Three-word runs that the same text has elsewhere.
        runs = words[whole] * np.uint64(3) + words[whole + 1] * np.uint64(5) + words[whole + 2] * np.uint64(7) + rows[whole].astype(np.uint64)
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        repeated = np.zeros(len(runs), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        # Words are spread evenly enough over a text to place them by their share of it.
        n_words = np.bincount(rows, minlength=len(length))
        nth = np.arange(len(rows)) - (np.cumsum(n_words) - n_words)[rows]
        passage = first[rows] + nth * passages[rows] // n_words[rows]
        total = np.bincount(passage, minlength=len(owners))
        features[:, -2] = np.bincount(passage[whole], repeated, len(owners)) / np.maximum(1, total)
        features[:, -1] = total / np.maximum(1, counts)
    return owners, np.sqrt(features)


def _attend(model: dict, x: np.ndarray, starts: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, ...]:
    encoded = np.tanh(x @ model["encode"] + model["encode_bias"])
    content, gate = np.tanh(encoded @ model["content"]), 1 / (1 + np.exp(-(encoded @ model["gate"])))
    energy = np.exp(np.clip((content * gate) @ model["attend"], -30, 30))
    weight = energy / np.add.reduceat(energy, starts)[bags]
    pooled = np.add.reduceat(weight[:, None] * encoded, starts)
    score = 1 / (1 + np.exp(-np.clip(pooled @ model["score"] + model["score_bias"], -30, 30)))
    return encoded, content, gate, weight, pooled, score


def _gradients(model: dict, x: np.ndarray, starts: np.ndarray, bags: np.ndarray, labels: np.ndarray, worth: np.ndarray) -> dict:
    encoded, content, gate, weight, pooled, score = _attend(model, x, starts, bags)
    error = (score - labels) * worth / len(labels)
    to_pooled = (error[:, None] * model["score"])[bags]
    to_weight = (encoded * to_pooled).sum(axis=1)
    to_energy = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[bags])
    to_content = to_energy[:, None] * model["attend"] * gate * (1 - content ** 2)
    to_gate = to_energy[:, None] * model["attend"] * content * gate * (1 - gate)
    to_encoded = weight[:, None] * to_pooled + to_content @ model["content"].T + to_gate @ model["gate"].T
    to_encoded *= 1 - encoded ** 2
    return {"encode": x.T @ to_encoded, "encode_bias": to_encoded.sum(axis=0), "content": encoded.T @ to_content,
            "gate": encoded.T @ to_gate, "attend": (content * gate).T @ to_energy,
            "score": pooled.T @ error, "score_bias": error.sum()}


def train(features: list[np.ndarray], labels: np.ndarray) -> dict:
    """Learn from one feature matrix and one label (0 or 1) per document, both labels weighing the same."""
    rng = np.random.default_rng(1)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = {"encode": draw(FEATURES, ENCODED), "encode_bias": np.zeros(ENCODED), "content": draw(ENCODED, ATTENTION),
             "gate": draw(ENCODED, ATTENTION), "attend": draw(ATTENTION), "score": draw(ENCODED), "score_bias": np.zeros(())}
    everything = np.concatenate(features)
    model["centre"], model["spread"] = everything.mean(axis=0), everything.std(axis=0) + 0.02
    features = [(x - model["centre"]) / model["spread"] for x in features]
    worth = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    moments = {name: [0.0, 0.0] for name in model}
    for step in range(1, STEPS + 1):
        chosen = rng.choice(len(labels), min(BATCH, len(labels)), replace=False)
        sizes = np.array([len(features[k]) for k in chosen])
        bags = np.repeat(np.arange(len(chosen)), sizes)
        found = _gradients(model, np.concatenate([features[k] for k in chosen]), np.cumsum(sizes) - sizes, bags, labels[chosen], worth[chosen])
        for name, gradient in found.items():
            gradient = gradient + 1e-4 * model[name]
            first, second = moments[name]
            first, second = moments[name] = [0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2]
            pace = RATE * (1 - step / (STEPS + 1))
            model[name] = model[name] - pace * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality_model(labelled: DataFrame, label_column: str = "quality", text_column: str = "text") -> dict | None:
    """Learn from rows with a text and a label 0 or 1; None unless both labels occur.

    More than ``TRAINING_DOCS`` rows are sampled by a hash of the text.
    """
    labelled = labelled.select(F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text")).where("label in (0, 1)")
    share = min(1.0, TRAINING_DOCS / max(1, labelled.count()))

    @F.arrow_udf("array<binary>")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            bags = []
            for part in slices(texts):
                owners, features = passage_features(part)
                bags += [[x.tobytes()] for x in np.split(features, np.flatnonzero(np.diff(owners)) + 1)]
            yield pa.array(bags, pa.list_(pa.binary()))

    sample = (labelled.where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 60)) < int(share * (1 << 60)))
              .select("label", encode("text").alias("bag")).toPandas())
    if sample.label.nunique() < 2:
        return None
    sample["bag"] = [b[0] for b in sample.bag]
    sample = sample.sort_values(["label", "bag"])
    return train([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in sample.bag], sample.label.to_numpy(float))


def score_quality(docs: DataFrame, model: dict | None, text_column: str = "text") -> DataFrame:
    """``docs`` with score, from 0 to 1, higher where label 1 is likelier.

    Null and empty texts are scored as a passage without content.  Without a model
    every score is 0.5.  A column already named score is replaced; all rows and other
    columns are kept.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in arrays:
            scores = []
            for part in slices(texts):
                owners, features = passage_features(part)
                starts = np.flatnonzero(np.append(True, np.diff(owners) > 0))
                scores.append(_attend(model, (features - model["centre"]) / model["spread"], starts, owners)[-1])
            yield pa.array(np.concatenate(scores), pa.float64())

    return docs.withColumn("score", score(F.col(text_column)))
