"""Toxicity: a bidirectional gated recurrent network with attention pooling, in NumPy.

A text is read as words. Each word enters with an embedding of the whole word
and the mean embedding of its character pairs, so that unseen spellings still
say something. Overlapping windows of words cover the whole text; each window
gets a logit by attention over its states, and the highest one is the text's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.frames import add_text_columns, bounded_sample
from tabml.llm.text import chunks, word_bounds, word_hashes

#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 32, 24
WORD_BITS, PAIR_BITS = 17, 12
WORD_SIZE, PAIR_SIZE, STATES = 8, 6, 10

#: Embeddings learn this much more slowly than the rest, or they would learn single texts by heart.
EMBEDDING_RATE = 0.1

#: Standard errors by which a word's share may differ between the labels by chance.
CHANCE = 3

#: Lower case for A-Z; other ASCII bytes than letters and digits become white space.
WORD_BYTES = np.array([ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)] + [*range(128, 256)],
                      np.uint8)


@dataclass
class RecurrentNetwork:
    """Weights by name: embeddings, the two directions' gates, attention and output."""

    weights: dict[str, np.ndarray]


def new_network(seed: int) -> RecurrentNetwork:
    """A network with small random weights."""
    rng = np.random.default_rng(seed)
    shapes = {"words": (1 << WORD_BITS, WORD_SIZE), "pairs": (1 << PAIR_BITS, PAIR_SIZE),
              "input0": (WORD_SIZE + PAIR_SIZE, 3 * STATES), "input1": (WORD_SIZE + PAIR_SIZE, 3 * STATES),
              "state0": (STATES, 3 * STATES), "state1": (STATES, 3 * STATES),
              "attention": (2 * STATES, 1), "output": (2 * STATES, 1)}
    weights = {k: (rng.standard_normal(s) / np.sqrt(min(s[0], 16))).astype(np.float32) for k, s in shapes.items()}
    weights["words"] *= 0.1
    weights["pairs"] *= 0.1
    weights |= {"bias0": np.zeros(3 * STATES, np.float32), "bias1": np.zeros(3 * STATES, np.float32),
                "offset": np.full(1, -1.0, np.float32)}
    return RecurrentNetwork(weights)


@dataclass
class Words:
    """The words of a run of texts: their buckets, their character pairs, and the windows over them."""

    buckets: np.ndarray
    pairs: np.ndarray
    pair_starts: np.ndarray
    windows: np.ndarray
    window_starts: np.ndarray


def read_words(flat: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts into words and windows. The word after the last one stands for padding.

    A text without words has one window of padding.
    """
    flat = WORD_BYTES[flat]
    starts, ends, firsts = word_bounds(flat, offsets)
    buckets = np.append((word_hashes(flat, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), 0)
    codes = np.append(flat, 32).astype(np.int64)
    pairs = np.append((codes[:-1] * 31 + codes[1:] * 7) & ((1 << PAIR_BITS) - 1), 0)
    lengths = np.diff(firsts)
    counts = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    window_starts = np.cumsum(counts) - counts
    begin = (np.arange(counts.sum()) - np.repeat(window_starts, counts)) * STRIDE + np.repeat(firsts[:-1], counts)
    windows = begin[:, None] + np.arange(WINDOW)
    windows = np.where(windows < np.repeat(firsts[1:], counts)[:, None], windows, len(starts))
    return Words(buckets, pairs, np.append(starts, len(flat)), windows, window_starts)


def word_inputs(net: RecurrentNetwork, words: Words) -> np.ndarray:
    """Each word's embedding beside the mean embedding of its character pairs."""
    table = net.weights["pairs"]
    lengths = np.diff(np.append(words.pair_starts, len(words.pairs))).astype(np.float32)[:, None]
    sums = [np.add.reduceat(table[:, k].take(words.pairs), words.pair_starts) for k in range(PAIR_SIZE)]
    return np.concatenate([net.weights["words"].take(words.buckets, axis=0), np.stack(sums, 1) / lengths], 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def run_direction(gates: np.ndarray, state_weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer; ``gates`` holds the inputs' part by step, window and gate."""
    state, states, n = np.zeros((gates.shape[1], STATES), np.float32), [], STATES
    for step in gates:
        fed = state @ state_weights
        both = sigmoid(step[:, : 2 * n] + fed[:, : 2 * n])
        update, reset = both[:, :n], both[:, n:]
        new = np.tanh(step[:, 2 * n :] + reset * fed[:, 2 * n :])
        if keep is not None:
            keep.append((state, update, reset, new, fed[:, 2 * n :]))
        state = new + update * (state - new)
        states.append(state)
    return np.stack(states)


def window_logits(net: RecurrentNetwork, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of each window of word inputs."""
    w, states = net.weights, []
    steps = np.ascontiguousarray(windows.T)
    for k in (0, 1):
        gates = (inputs @ w[f"input{k}"] + w[f"bias{k}"]).take(steps[:: 1 - 2 * k], axis=0)
        cells = None if keep is None else keep.setdefault(f"cells{k}", [])
        states.append(run_direction(gates, w[f"state{k}"], cells)[:: 1 - 2 * k])
    states = np.concatenate(states, 2)
    real = steps < len(inputs) - 1
    real[0] = True
    focus = np.where(real, (states @ w["attention"])[..., 0], np.float32(-1e9))
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    values = (states @ w["output"])[..., 0]
    if keep is not None:
        keep |= {"states": states, "focus": focus, "values": values, "steps": steps}
    return (focus * values).sum(0) + w["offset"][0]


def gradients(net: RecurrentNetwork, words: Words, inputs: np.ndarray, chosen: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the log loss by weight, through the chosen window of each text."""
    w, kept = net.weights, {}
    logits = window_logits(net, inputs, words.windows[chosen], kept)
    states, focus, values, steps = kept["states"], kept["focus"], kept["values"], kept["steps"]
    error = error.astype(np.float32)
    by_value = focus * error
    by_focus = by_value * (values - (logits - w["offset"][0]))
    grads = {"output": np.einsum("tbh,tb->h", states, by_value)[:, None], "offset": error.sum(keepdims=True),
             "attention": np.einsum("tbh,tb->h", states, by_focus)[:, None]}
    by_states = by_value[..., None] * w["output"][:, 0] + by_focus[..., None] * w["attention"][:, 0]
    by_inputs = np.zeros_like(inputs)
    for k in (0, 1):
        outer = by_states[:: 1 - 2 * k, :, k * STATES : (k + 1) * STATES]
        order = steps[:: 1 - 2 * k]
        back, by_state_weights, by_gates = 0, np.zeros_like(w[f"state{k}"]), []
        for t in range(WINDOW - 1, -1, -1):
            state, update, reset, new, fed = kept[f"cells{k}"][t]
            total = outer[t] + back
            by_update = total * (state - new) * update * (1 - update)
            by_new = total * (1 - update) * (1 - new * new)
            by_reset = by_new * fed * reset * (1 - reset)
            by_fed = np.concatenate([by_update, by_reset, by_new * reset], 1)
            by_state_weights += state.T @ by_fed
            back = total * update + by_fed @ w[f"state{k}"].T
            by_gates.append(np.concatenate([by_update, by_reset, by_new], 1))
        by_gates = np.stack(by_gates[::-1]).reshape(-1, 3 * STATES)
        grads |= {f"state{k}": by_state_weights, f"bias{k}": by_gates.sum(0), f"input{k}": inputs[order.ravel()].T @ by_gates}
        np.add.at(by_inputs, order.ravel(), by_gates @ w[f"input{k}"].T)
    used = np.unique(steps)
    grads["words"], grads["pairs"] = np.zeros_like(w["words"]), np.zeros_like(w["pairs"])
    np.add.at(grads["words"], words.buckets[used], by_inputs[used, :WORD_SIZE])
    edges = np.append(words.pair_starts, len(words.pairs))
    lengths = np.diff(edges)[used]
    places = np.repeat(edges[used] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    np.add.at(grads["pairs"], words.pairs[places], np.repeat(by_inputs[used, WORD_SIZE:] / lengths[:, None], lengths, axis=0))
    return grads


def telling_words(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """How much more often each word bucket occurs in texts of label 1, beyond chance, from -1 to 1.

    This starts the first place of the word embedding, so that training finds
    the windows that matter from the beginning.
    """
    seen = np.zeros((2, 1 << WORD_BITS))
    for first, end, flat, offsets in chunks(texts):
        clean = WORD_BYTES[flat]
        starts, ends, firsts = word_bounds(clean, offsets)
        buckets = (word_hashes(clean, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        rows = np.repeat(np.arange(first, end), np.diff(firsts))
        once = np.unique(rows << WORD_BITS | buckets)
        for label in (0, 1):
            seen[label] += np.bincount(once[labels[once >> WORD_BITS] == label] & ((1 << WORD_BITS) - 1), minlength=1 << WORD_BITS)
    rows = np.maximum(np.array([[(labels == 0).sum()], [(labels == 1).sum()]]), 1)
    share = (seen.sum(0) + 0.5) / (rows.sum() + 1)
    apart = (seen[1] / rows[1] - seen[0] / rows[0]) / np.sqrt(share * (1 - share) * (1 / rows).sum())
    return np.clip(np.sign(apart) * np.maximum(np.abs(apart) - CHANCE, 0) / 4, -1, 1)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 500, passes: int = 8, batch_bytes: int = 1 << 16, rate: float = 0.01,
          seed: int = 7) -> RecurrentNetwork:
    """Fit the network with Adam on whole texts, going on until there were ``steps`` batches.

    Without rows the network stays untrained and its scores mean nothing.
    """
    net = new_network(seed)
    if not len(labels):
        return net
    net.weights["words"][:, 0] = telling_words(texts, labels) * 2
    share = np.clip(labels.mean(), 0.02, 0.98)
    weight = np.where(labels == 1, np.sqrt(0.5 / share), np.sqrt(0.5 / (1 - share)))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    order, done = np.random.default_rng(seed), 0
    batches = min(steps, passes * max(1, pa.compute.sum(pa.compute.binary_length(texts)).as_py() or 0) // batch_bytes + passes)
    while done < batches:
        mixed = order.permutation(len(labels))
        for first, end, flat, offsets in chunks(texts.take(pa.array(mixed)), batch_bytes):
            rows = mixed[first:end]
            words = read_words(flat, offsets)
            inputs = word_inputs(net, words)
            logits = window_logits(net, inputs, words.windows)
            top = np.maximum.reduceat(logits, words.window_starts)
            text = np.repeat(np.arange(len(rows)), np.diff(np.append(words.window_starts, len(logits))))
            hits = np.flatnonzero(logits == top[text])
            chosen = hits[np.unique(text[hits], return_index=True)[1]]
            error = (sigmoid(top) - labels[rows]) * weight[rows] / len(rows)
            done += 1
            step = rate * min(1, max(0.02, 2 * (1 - done / batches)))
            for name, g in gradients(net, words, inputs, chosen, error).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[name] -= step * (EMBEDDING_RATE if name in ("words", "pairs") else 1) * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-6)
    return net


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
        per_label: int = 1200) -> RecurrentNetwork:
    """Train on at most about ``per_label`` labelled documents of each label, chosen by a hash of the key.

    Rows with a null label teach nothing; null texts count as empty.
    """
    chosen = bounded_sample(labels.select(key, label).where(F.col(label).isin(0, 1)), key, label, per_label)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(key).toArrow()
    return train(rows.column(text).combine_chunks(), np.asarray(rows.column(label), np.float64))


def rate(net: RecurrentNetwork, texts: pa.Array) -> np.ndarray:
    """Probability of toxic content for each text of a batch: that of its worst window."""
    scores = np.zeros(len(texts))
    for first, end, flat, offsets in chunks(texts):
        words = read_words(flat, offsets)
        logits = window_logits(net, word_inputs(net, words), words.windows)
        scores[first:end] = sigmoid(np.maximum.reduceat(logits, words.window_starts))
    return scores


def score(docs: DataFrame, net: RecurrentNetwork, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = rate(shared.value, texts)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_text_columns(docs, text, "score double, predicted int", compute)
