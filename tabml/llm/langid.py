"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, a row for each language and a
column for each hash bucket. It has a fixed size, so it is broadcast, and a batch
is scored as a sparse product: the entries of the n-grams that occur are gathered
and summed for each text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.frames import add_text_columns, bounded_sample
from tabml.llm.text import chunks

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
#: Odd factors that hash the characters of an n-gram by their place in it.
WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the log-probability of each n-gram bucket by order and language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


@cache
def _folded() -> np.ndarray:
    """Lower-cased code of every character of the basic plane that is a letter, 0 for the others."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


def letter_codes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters of every text with two gaps (0) behind each, and where each text begins.

    Every run of characters that are no letters acts as a word border.
    """
    text = flat.tobytes().decode("utf-8", "replace")
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])[offsets]
    if begins[-1] != len(chars):  # bytes that are no valid UTF-8: decode text by text
        texts = [flat[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    codes = _folded()[np.minimum(chars, 0xFFFF)]
    high = np.flatnonzero(chars > 0xFFFF)
    codes[high] = [c if chr(c).isalpha() else 0 for c in chars[high]]
    gaps = 2 * np.arange(len(begins))
    out = np.zeros(len(codes) + gaps[-1], np.uint32)
    out[np.arange(len(codes)) + np.repeat(gaps[:-1], np.diff(begins))] = codes
    return out, begins + gaps


def ngram_buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash bucket of the n-gram that begins at each character; n-grams without a letter get 0."""
    hashed = codes * WEIGHTS[0]
    for k in range(1, order):
        hashed[:-k] += codes[k:] * WEIGHTS[k]
    return hashed >> np.uint32(32 - BUCKET_BITS)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = 1500) -> LanguageModel:
    """Learn from at most about ``per_language`` whole texts of each language.

    Rows with a null language or text teach nothing. Without any labelled row
    the model knows no language and answers ``und``.
    """
    known = docs.select(key, text, lang).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = bounded_sample(known, key, lang, per_language).select(lang, text).toArrow()
    languages = sorted(set(rows.column(0).to_pylist()))
    counts = np.full((len(ORDERS), len(languages), 1 << BUCKET_BITS), 0.5)
    priors = np.zeros(len(languages))
    for k, language in enumerate(languages):
        own = rows.filter(pa.compute.equal(rows.column(0), language)).column(1).combine_chunks()
        priors[k] = len(own)
        for _, _, flat, offsets in chunks(own):
            codes, _ = letter_codes(flat, offsets)
            for i, order in enumerate(ORDERS):
                counts[i, k] += np.bincount(ngram_buckets(codes, order), minlength=1 << BUCKET_BITS)
    log_probs = np.log(counts / counts[..., 1:].sum(-1, keepdims=True))
    log_probs[..., 0] = 0
    return LanguageModel(languages, log_probs, np.log(priors / max(priors.sum(), 1)) if len(priors) else priors)


def classify(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and its posterior probability for each text of a batch."""
    best, sure = np.full(len(texts), -1), np.zeros(len(texts))
    if model.languages:
        for first, end, flat, offsets in chunks(texts):
            codes, begins = letter_codes(flat, offsets)
            totals = np.tile(model.log_priors, (end - first, 1))
            for i, order in enumerate(ORDERS):
                buckets = ngram_buckets(codes, order)
                for k in range(len(model.languages)):
                    totals[:, k] += np.add.reduceat(model.log_probs[i, k].take(buckets), begins[:-1])
            odds = np.exp(totals - totals.max(1, keepdims=True))
            lettered = np.maximum.reduceat(codes, begins[:-1]) > 0
            best[first:end] = np.where(lettered, totals.argmax(1), -1)
            sure[first:end] = np.where(lettered, odds.max(1) / odds.sum(1), 0)
    names = pa.array([*model.languages, UNKNOWN])
    return names.take(pa.array(best % len(names))), pa.array(sure)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with a column for the language and one for its probability.

    A text that is null or has no letter gets ``und`` with score 0. Of equally
    likely languages the alphabetically first is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, text, f"{language} string, {score} double", lambda texts: classify(shared.value, texts))
