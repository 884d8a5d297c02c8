"""Language identification by a small recurrent network over bytes.

A bidirectional gated recurrent network reads texts as UTF-8 bytes and gives
every position the probability of each language; a document's probabilities are
the means over all of its positions. The network is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled pieces of text.
Prediction runs over whole texts in Spark tasks, thousands of pieces at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import fold, labelled_sample
from strata.llm.text import blocks

#: Bytes read as one sequence; longer texts are read piece by piece.
PIECE = 64
#: Units in each direction.
UNITS = 8
#: Pieces of text sampled for each language, and how often training passes over them.
SAMPLE = 3000
EPOCHS = 8
#: Documents of fold 2 of 4 are held out of training.
FOLDS, HELD_OUT = 4, 2
#: Predicted where a text has no letter.
UNDETERMINED = "und"
#: Mean probability below which the filter rejects a document.
LEAST_SCORE = 0.5

_FOLD_CASE = np.arange(256, dtype=np.uint8)
_FOLD_CASE[ord("A") : ord("Z") + 1] += 32


class Network(NamedTuple):
    """`inputs` (2, 256, 3 units): what each byte adds to update gate, reset gate and candidate, by
    direction; `state` (2, units, 3 units): what the state adds; `out` and `bias` give the labels' logits."""

    labels: list[str]
    inputs: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _read(net: Network, pieces: np.ndarray) -> np.ndarray:
    """States (length, 2, pieces, units) at every position, from both directions.

    All arrays are reused from step to step, and gates are taken as half a
    hyperbolic tangent, so a step costs few passes over small arrays.
    """
    n, length = pieces.shape
    units = net.state.shape[1]
    half = np.float32(0.5)
    columns = np.ascontiguousarray(pieces.T)
    gate_in, new_in = np.ascontiguousarray(net.inputs[..., : 2 * units] * half), np.ascontiguousarray(net.inputs[..., 2 * units :])
    gate_of, new_of = np.ascontiguousarray(net.state[..., : 2 * units] * half), np.ascontiguousarray(net.state[..., 2 * units :])
    h = np.zeros((2, n, units), np.float32)
    gates, new = np.empty((2, n, 2 * units), np.float32), np.empty_like(h)
    add, past = np.empty_like(gates), np.empty_like(h)
    states = np.empty((length, 2, n, units), np.float32)
    for t in range(length):
        for way, column in enumerate((columns[t], columns[length - 1 - t])):
            np.take(gate_in[way], column, axis=0, out=gates[way], mode="clip")
            np.take(new_in[way], column, axis=0, out=new[way], mode="clip")
            np.dot(h[way], gate_of[way], out=add[way])
            np.dot(h[way], new_of[way], out=past[way])
        gates += add
        np.tanh(gates, out=gates)
        gates += 1
        gates *= half
        past *= gates[..., units:]
        new += past
        np.tanh(new, out=new)
        h -= new
        h *= gates[..., :units]
        h += new
        states[t, 0], states[length - 1 - t, 1] = h[0], h[1]
    return states


def _probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Label probabilities (labels, length, pieces) at every position; states lie within 1, so logits are bounded."""
    length, _, n, units = states.shape
    logits = net.out[:units].T @ states[:, 0].reshape(-1, units).T
    logits += net.out[units:].T @ states[:, 1].reshape(-1, units).T
    logits += net.bias[:, None]
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits /= logits.sum(0)
    return logits.reshape(-1, length, n)


def _gradient(net: Network, pieces: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy over all positions that hold text."""
    n, length = pieces.shape
    units = net.state.shape[1]
    steps = []
    h = np.zeros((2, n, units), np.float32)
    states = np.empty((length, 2, n, units), np.float32)
    for t in range(length):
        x = np.stack([net.inputs[0][pieces[:, t]], net.inputs[1][pieces[:, length - 1 - t]]])
        a = h @ net.state
        gates = (np.tanh((x + a)[..., : 2 * units] / 2) + 1) / 2
        z, r, a = gates[..., :units], gates[..., units:], a[..., 2 * units :]
        new = np.tanh(x[..., 2 * units :] + r * a)
        steps.append((h, z, r, new, a))
        h = new + z * (h - new)
        states[t, 0], states[length - 1 - t, 1] = h
    error = np.ascontiguousarray(_probabilities(net, states).transpose(1, 2, 0))
    states = np.concatenate([states[:, 0], states[:, 1]], -1)
    error[:, np.arange(n), target] -= 1
    text = (pieces.T != 0).astype(np.float32)
    error *= (text / text.sum())[..., None]
    d_out = np.einsum("tnu,tnk->uk", states, error)
    d_states = error @ net.out.T
    d_inputs, d_state = np.zeros_like(net.inputs), np.zeros_like(net.state)
    dh = np.zeros((2, n, units), np.float32)
    for t in reversed(range(length)):
        before, z, r, new, a = steps[t]
        dh[0] += d_states[t, :, :units]
        dh[1] += d_states[length - 1 - t, :, units:]
        d_new = dh * (1 - z) * (1 - new * new)
        d_z = dh * (before - new) * z * (1 - z)
        d_r = d_new * a * r * (1 - r)
        d_a = np.concatenate([d_z, d_r, d_new * r], -1)
        d_x = np.concatenate([d_z, d_r, d_new], -1)
        d_state += before.transpose(0, 2, 1) @ d_a
        np.add.at(d_inputs[0], pieces[:, t], d_x[0])
        np.add.at(d_inputs[1], pieces[:, length - 1 - t], d_x[1])
        dh = dh * z + d_a @ net.state.transpose(0, 2, 1)
    return [d_inputs, d_state, d_out, error.sum((0, 1))]


def train(pieces: np.ndarray, target: np.ndarray, labels: list[str], epochs: int = EPOCHS, units: int = UNITS) -> Network:
    """Fit a network to `pieces` (rows of bytes, padded with 0) with label indices `target`."""
    rng = np.random.default_rng(5)
    sizes = [(2, 256, 3 * units), (2, units, 3 * units), (2 * units, len(labels)), (len(labels),)]
    weights = [(rng.normal(size=s) * 0.3 * (len(s) > 1)).astype(np.float32) for s in sizes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    batch, step = 256, 0
    total = epochs * -(-len(pieces) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            step += 1
            rate = 0.02 * (1 - step / (total + 1))
            for w, g, m, s in zip(weights, _gradient(Network(labels, *weights), pieces[rows], target[rows]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Network(labels, *weights)


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of `PIECE` bytes, the last of each padded with 0, and the text of each row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // PIECE)
    doc = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[doc] + PIECE * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = start[:, None] + np.arange(PIECE)
    inside = at < offsets[doc + 1][:, None]
    return np.where(inside, _FOLD_CASE[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8), doc


def predict(net: Network, column: pa.Array, at_once: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Label index and mean probability of each whole text; an empty text gives the first label and 0."""
    sums, sizes = np.zeros((len(column), len(net.labels))), np.ones(len(column))
    for block in blocks(column):
        if not len(block.data):
            continue
        pieces, doc = cut_pieces(block.data, block.offsets)
        for at in range(0, len(pieces), at_once):
            part = pieces[at : at + at_once]
            pooled = np.einsum("ktn,tn->nk", _probabilities(net, _read(net, part)), (part.T != 0).astype(np.float32))
            np.add.at(sums, block.first + doc[at : at + at_once], pooled)
        sizes[block.first : block.first + len(block.offsets) - 1] = np.maximum(np.diff(block.offsets), 1)
    return sums.argmax(1), np.clip(sums.max(1) / sizes, 0, 1)


def fit_languages(docs: DataFrame) -> Network | None:
    """Train on pieces of the documents' texts and their `lang`, without the held-out fold; None without labels."""
    known = docs.where((fold(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = known.select("lang", "text", "doc_id", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("n"))
    start = F.pmod(F.xxhash64("doc_id", "n"), F.greatest(F.length("text") - PIECE // 2, F.lit(1))) + 1
    piece = F.col("text").substr(start.cast("int"), F.lit(PIECE))
    sample = labelled_sample(drawn.select("lang", "doc_id", "n", piece.alias("piece")), "lang", SAMPLE)
    if sample.empty:
        return None
    labels = sorted(sample["lang"].unique())
    rows = np.zeros((len(sample), PIECE), np.uint8)
    for i, text in enumerate(sample["piece"]):
        part = np.frombuffer(text.encode()[:PIECE], np.uint8)
        rows[i, : len(part)] = _FOLD_CASE[part]
    return train(rows, np.searchsorted(labels, sample["lang"]), labels)


def identify_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """Add `lang_pred` and `score` to the documents, read from `text` alone.

    Null texts and those without a letter are `und` with score 0, as is every
    text if there was nothing to learn from.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*[docs[f"`{c}`"] for c in names])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(net.labels)
        for batch in batches:
            best, score = predict(net, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, labels.take(pa.array(best)), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    schema = docs.withColumns({"_letters": letters, "lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    found = docs.withColumn("_letters", letters).mapInArrow(task, schema)
    return found.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0),
    }).drop("_letters")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised with a mean probability of `LEAST_SCORE`, unchanged."""
    # Under names of their own, so that no column of the documents gives way.
    own = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_rest"))
    found = identify_languages(own, fit_languages(docs))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return found.select(*[F.col("text") if c == "text" else F.col(f"_rest.`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, with its fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
