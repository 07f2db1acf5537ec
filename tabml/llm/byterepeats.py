"""Remove bytes that repeat an earlier document, by deep-shallow sorting of suffixes.

Suffixes are sorted by their first bytes only, word by word as in multikey
quicksort. Groups that still agree then are long common prefixes, which
sorting handles badly: they are settled by blind tries, which look at the one
place where two suffixes part.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from tabml.llm.repeats import Units, Windows, rewrite_repeats
from tabml.llm.text import BYTE_CODES, mix64, window_hashes

#: Bytes that are sorted before tries take over.
SHALLOW = 16


def read_bytes(flat: np.ndarray, offsets: np.ndarray) -> Units:
    """Every byte is a unit."""
    places = np.arange(len(flat))
    return BYTE_CODES[flat], places, places + 1, offsets


def refine(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split groups by a value: one pass of a multikey sort. The order of the parts is of no use here, so it is free."""
    return np.unique(mix64(mix64(groups.astype(np.uint64)) ^ values), return_inverse=True)[1]


def blind_tries(codes: np.ndarray, eights: np.ndarray, starts: np.ndarray, length: int, depth: int, groups: np.ndarray) -> np.ndarray:
    """Groups of suffixes that agree in all ``length`` units, given groups that agree in the first ``depth``.

    Each round compares a group's suffixes with its first one. Those that agree
    throughout form a leaf; the others leave the path at a branching place and
    go on as one group for each place and unit found there. ``eights`` stands
    for eight units at once, which finds the place faster.
    """
    out, leaves = np.empty(len(groups), np.int64), 0
    active = np.arange(len(groups))
    while len(active):
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        leader, own = starts[active[first]][group], starts[active]
        branch = np.full(len(active), length)
        open_ = np.flatnonzero(leader != own)
        for k in [*range(depth, length - 8, 8), max(0, length - 8)] if length >= 8 else []:
            parts = eights[leader[open_] + k] != eights[own[open_] + k]
            branch[open_[parts]] = -k - 1
            open_ = open_[~parts]
        near = np.flatnonzero(branch < 0) if length >= 8 else open_
        place = -branch[near] - 1 if length >= 8 else np.zeros(len(near), np.int64)
        while len(near):
            parts = codes[leader[near] + place] != codes[own[near] + place]
            branch[near[parts]] = place[parts]
            near, place = near[~parts], place[~parts] + 1
            near, place = near[place < length], place[place < length]
        same = branch == length
        out[active[same]] = leaves + group[same]
        leaves += len(first)
        active, group, branch = active[~same], group[~same], branch[~same]
        groups = refine(group * (length + 1) + branch, codes[starts[active] + branch])
    return out


def deep_shallow_groups(codes: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes: shallow multikey passes, then blind tries."""
    depth = min(SHALLOW, length // 8 * 8)
    eights = np.concatenate([window_hashes(codes, 8), codes[:7]])
    for k in range(0, depth, 8):
        groups = refine(groups, eights[starts + k])
    return blind_tries(codes, eights, starts, length, depth, groups)


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the ranges, the bytes removed, and the number of ranges."""
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))
    return kept, len(text) - len(kept), len(starts)


def remove_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50, with_text: bool = True) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that also starts in one with a smaller key.

    Returns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, and what is left as binary ``kept`` if
    ``with_text``; a cut may fall inside a character. Null text counts as empty; shorter texts stay whole.
    """
    windows = Windows(read_bytes, deep_shallow_groups, length, min(16, length))

    def rewrite(value: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        kept, removed, spans = cut(value, starts, ends)
        return (len(value), removed, spans, hashlib.sha256(kept).hexdigest(), *[kept] * with_text)

    return rewrite_repeats(docs, text, key, windows, "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text, rewrite)
