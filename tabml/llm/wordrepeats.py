"""Remove passages that repeat an earlier document, by suffix trees split by prefix.

The suffixes at word starts are split by their first words; a prefix that too
many suffixes share is made longer until each group fits in memory. Each group
then is a subtree, built from its root down. Nodes at the depth of a window or
deeper with several suffixes below are the repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from tabml.llm.repeats import Units, Windows, rewrite_repeats
from tabml.llm.text import SPACES, word_bounds, word_hashes

#: Suffixes that a subtree should hold at most; longer prefixes split larger groups.
SUBTREE = 4096


def read_words(flat: np.ndarray, offsets: np.ndarray) -> Units:
    """Every run of characters without white space is a unit."""
    starts, ends, firsts = word_bounds(flat, offsets)
    return word_hashes(flat, starts, ends), starts, ends, firsts


def split(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Groups split by the next word of their suffixes, numbered from 0."""
    order = np.lexsort((words, groups))
    new = np.append(True, (np.diff(groups[order]) != 0) | (words[order][1:] != words[order][:-1]))[: len(order)]
    out = np.empty(len(groups), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def subtree_nodes(words: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray) -> np.ndarray:
    """The node at depth ``length`` above each suffix: suffixes that share their first ``length`` words share it.

    Subtrees grow from the root. An edge is followed along its first suffix as
    far as all of ``length``; suffixes that leave it go on in the child they
    branch to. Single suffixes are leaves and need no further look.
    """
    depth = np.zeros(len(starts), np.int64)
    groups = split(groups, words[starts])
    depth += 1
    while True:  # longer prefixes for groups that are too large
        large = np.flatnonzero((np.bincount(groups, minlength=1)[groups] > SUBTREE) & (depth < min(8, length)))
        if not len(large):
            break
        groups[large] = groups.max() + 1 + split(groups[large], words[starts[large] + depth[large]])
        depth[large] += 1
    node, nodes, active = np.empty(len(starts), np.int64), 0, np.arange(len(starts))
    while len(active):
        _, first, group, sizes = np.unique(groups, return_index=True, return_inverse=True, return_counts=True)
        edge, own, leaves_at = starts[active[first]][group], starts[active], np.full(len(active), length)
        on_edge = np.flatnonzero((sizes[group] > 1) & (edge != own))
        for k in range(1, length):
            if not len(on_edge):
                break
            leaves = words[edge[on_edge] + k] != words[own[on_edge] + k]
            leaves_at[on_edge[leaves]] = k
            on_edge = on_edge[~leaves]
        below = leaves_at == length
        node[active[below]] = nodes + group[below]
        nodes += len(first)
        active, group, leaves_at = active[~below], group[~below], leaves_at[~below]
        groups = split(group * (length + 1) + leaves_at, words[starts[active] + leaves_at])
    return node


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50, with_text: bool = True) -> DataFrame:
    """Every document without the words covered by a run of ``length`` words that also starts in one with a smaller key.

    Returns ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words joined by single spaces, and ``kept``,
    the text without the removed passages but otherwise unchanged, if ``with_text``. Null text has no words and
    stays null; shorter texts stay whole. Keys are to be unique: texts that share one would be cut alike.
    """
    windows = Windows(read_words, subtree_nodes, length, min(5, length))

    def rewrite(value: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        flat = np.frombuffer(value, np.uint8)
        n_words = len(word_bounds(flat, np.array([0, len(flat)]))[0])
        parts = [value[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(value)], strict=True)]
        words = [w for part in parts for w in part.translate(AS_SPACE).split(b" ") if w]
        kept = value if not len(starts) else b" ".join(p for p in (part.strip(b" \t\n\v\f\r") for part in parts) if p)
        return (n_words, n_words - len(words), hashlib.sha256(b" ".join(words)).hexdigest(), *[kept.decode("utf-8", "replace")] * with_text)

    return rewrite_repeats(docs, text, key, windows, "n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text, rewrite)


#: Translates every white-space byte to a plain space.
AS_SPACE = bytes(32 if SPACES[b] else b for b in range(256))
