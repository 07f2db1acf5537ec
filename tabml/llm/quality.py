"""Quality classifier: a small byte-level convolutional network in NumPy.

Each byte enters as its eight bits. Learned filters slide over the whole text;
their responses are max-pooled within overlapping chunks, and the mean and the
maximum over all chunks feed one hidden layer that gives the probability.
Every byte of a text is in a chunk, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.frames import add_text_columns, bounded_sample
from tabml.llm.text import chunks

#: Bytes under a filter, bytes between two filter positions, and bytes in half a chunk.
WIDTH, STEP, HALF = 8, 4, 128
FILTERS, HIDDEN = 24, 16
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


@dataclass
class ByteNetwork:
    """Filters with their offsets, the hidden layer and the output layer."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.output, self.output_bias]


def new_network(seed: int) -> ByteNetwork:
    """A network with small random weights."""
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    return ByteNetwork(weights(8 * WIDTH, FILTERS), np.zeros(FILTERS, np.float32), weights(2 * FILTERS, HIDDEN),
                       np.zeros(HIDDEN, np.float32), weights(HIDDEN, 1), np.zeros(1, np.float32))


def byte_windows(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits under the filter at every position, by half chunk, and each text's first half chunk.

    Texts are padded with zero bytes to whole half chunks, at least two of
    them, so that a filter never sees two texts at once.
    """
    lengths = np.diff(offsets)
    halves = np.maximum(2, -(-(lengths + WIDTH) // HALF))
    begins = np.concatenate([[0], np.cumsum(halves)])
    padded = np.zeros(begins[-1] * HALF + WIDTH, np.uint8)
    padded[np.arange(len(flat)) + np.repeat(begins[:-1] * HALF - offsets[:-1], lengths)] = flat
    views = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[: begins[-1] * HALF : STEP]
    return BITS.take(views, axis=0).reshape(begins[-1], HALF // STEP, 8 * WIDTH), begins


def forward(net: ByteNetwork, windows: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    """All layers' values for the texts whose half chunks begin at ``begins``."""
    responses = (windows.reshape(-1, 8 * WIDTH) @ net.filters).reshape(*windows.shape[:2], FILTERS)
    pooled = responses.max(1) + net.filter_bias
    chunk = np.maximum(pooled[:-1], pooled[1:])
    last = begins[1:] - 1  # a text's last half chunk begins no further chunk
    inside = np.ones(len(pooled), bool)
    inside[last] = False
    chunk = np.maximum(chunk[inside[:-1]], 0)
    counts = np.diff(begins) - 1
    starts = np.cumsum(counts) - counts
    features = np.concatenate([np.add.reduceat(chunk, starts) / counts[:, None], np.maximum.reduceat(chunk, starts)], 1)
    hidden = np.tanh(features @ net.hidden + net.hidden_bias)
    logit = (hidden @ net.output + net.output_bias)[:, 0]
    return {"responses": responses, "pooled": pooled, "chunk": chunk, "counts": counts, "starts": starts,
            "first_half": np.flatnonzero(inside), "features": features, "hidden": hidden,
            "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}


def gradients(net: ByteNetwork, windows: np.ndarray, layers: dict[str, np.ndarray], error: np.ndarray) -> list[np.ndarray]:
    """Gradient of the log loss by parameter; ``error`` is each text's weighted score minus its label."""
    hidden, features, chunk = layers["hidden"], layers["features"], layers["chunk"]
    by_logit = error[:, None].astype(np.float32)
    by_hidden = (by_logit @ net.output.T) * (1 - hidden**2)
    by_features = by_hidden @ net.hidden.T
    text = np.repeat(np.arange(len(error)), layers["counts"])
    top = chunk == features[text, FILTERS:]
    share = top / np.maximum(np.add.reduceat(top.astype(np.float32), layers["starts"])[text], 1)
    by_chunk = (by_features[text, :FILTERS] / layers["counts"][text, None] + by_features[text, FILTERS:] * share) * (chunk > 0)
    half = layers["first_half"][:, None] + (layers["pooled"][layers["first_half"]] < layers["pooled"][layers["first_half"] + 1])
    place = layers["responses"].argmax(1)[half, np.arange(FILTERS)]
    by_filter = np.einsum("cfw,cf->wf", windows[half, place], by_chunk)
    return [by_filter, by_chunk.sum(0), features.T @ by_hidden, by_hidden.sum(0), hidden.T @ by_logit, by_logit.sum(0)]


def train(texts: pa.Array, labels: np.ndarray, steps: int = 600, batch_bytes: int = 1 << 16, rate: float = 0.004,
          seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam; the rarer label weighs more, up to equal shares' square root.

    Texts are taken whole, over and over until there were ``steps`` batches. Without rows the network stays untrained and its
    scores mean nothing.
    """
    net = new_network(seed)
    if not len(labels):
        return net
    share = np.clip(labels.mean(), 0.02, 0.98)
    weight = np.where(labels == 1, np.sqrt(0.5 / share), np.sqrt(0.5 / (1 - share)))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    order, done = np.random.default_rng(seed), 0
    while done < steps:
        mixed = order.permutation(len(labels))
        for first, end, flat, offsets in chunks(texts.take(pa.array(mixed)), batch_bytes):
            rows = mixed[first:end]
            windows, begins = byte_windows(flat, offsets)
            layers = forward(net, windows, begins)
            error = (layers["score"] - labels[rows]) * weight[rows] / len(rows)
            done += 1
            step = rate * min(1, max(0.02, 2 * (1 - done / steps)))
            for p, g, (m, v) in zip(net.parameters(), gradients(net, windows, layers, error), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= step * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
        per_label: int = 1500) -> ByteNetwork:
    """Train on at most about ``per_label`` labelled documents of each label, chosen by a hash of the key.

    The bound keeps the training set, and so the broadcast of the chosen
    labels, at a fixed size. Rows with a null label teach nothing; null texts
    count as empty.
    """
    chosen = bounded_sample(labels.select(key, label).where(F.col(label).isin(0, 1)), key, label, per_label)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(key).toArrow()
    return train(rows.column(text).combine_chunks(), np.asarray(rows.column(label), np.float64))


def rate(net: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for each text of a batch."""
    scores = np.zeros(len(texts))
    for first, end, flat, offsets in chunks(texts):
        scores[first:end] = forward(net, *byte_windows(flat, offsets))["score"]
    return scores


def score(docs: DataFrame, net: ByteNetwork, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better text) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = rate(shared.value, texts)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_text_columns(docs, text, "score double, predicted int", compute)
