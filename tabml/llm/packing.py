"""Pack tokenised documents into sequences of fixed length by fitting patterns to the length histogram.

Only the number of pieces of each length matters for packing, and that
histogram has a bounded size. Patterns of two or three lengths that fill a
sequence exactly are enumerated, and non-negative least squares finds how often
to use each. The rounded counts are taken, and what is left over is packed by
best fit, still on the histogram. Spark then gives each piece its place.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.session import ensure_checkpoint_dir

#: How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids under a tokenizer file's content.

    A byte-level vocabulary whose ids follow its merge order means the same to
    ``tiktoken``, which gives the same ids several times faster. Any other
    file is left to ``tokenizers``. Where a text holds the string of one of the
    file's added tokens, it gets that token's id.
    """
    spec = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    tokens = spec.get("added_tokens") or []
    added = {t["content"]: t["id"] for t in tokens}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow 255
    as_char = {b: chr(b) for b in visible} | {
        b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in set(visible))}
    as_byte = {c: b for b, c in as_char.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocab = {k: v for k, v in model.get("vocab", {}).items() if k not in added}
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
             and spec.get("normalizer") is None and not model.get("ignore_merges")
             and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in tokens)
             and not any(a != b and a in b for a in added for b in added)
             and [vocab.get(a + b) for a, b in merges] == [*range(256, 256 + len(merges))])
    if not plain:
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {bytes(as_byte[c] for c in token): rank for token, rank in vocab.items()}
    encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return lambda text: encoding.encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", length: int = 1024,
                 end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``length``.

    Documents are cut only if they are longer; then all pieces but the first
    are full. Null text counts as empty. ``ids`` holds a piece's tokens if
    ``with_ids``; ``ids_crc32`` is the checksum of them as little-endian
    unsigned 32-bit numbers. Only the driver reads the tokenizer file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def run(frames):
        encode = encoder(definition.value)
        for frame in frames:
            codes, texts = pd.factorize(frame[text].fillna(""))
            cut = []
            for value in texts:
                ids = np.array([*encode(value), end_id], "<u4")
                first = (len(ids) - 1) % length + 1
                edges = [0, *range(first, len(ids) + 1, length)]
                cut.append([(k, a, b - a, zlib.crc32(ids[a:b].tobytes()), *([ids[a:b].astype(np.int32)] * with_ids))
                            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
            rows = [(row, *piece) for row, code in zip(frame[key], codes, strict=True) for piece in cut[code]]
            names = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
            yield pd.DataFrame(rows, columns=names)

    return docs.select(key, text).mapInPandas(run, schema + ", ids array<int>" * with_ids)


def fit_patterns(histogram: np.ndarray, rounds: int = 200) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern of lengths so that every piece of the histogram is packed.

    ``histogram[n]`` is the number of pieces of length n; its last place is the
    length of a sequence. A pattern maps lengths to how many pieces it takes.
    """
    size, left, plan = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    there = np.flatnonzero(left[:size])
    there = there[there > 0]
    a, b = (x.ravel() for x in np.meshgrid(there, np.append(0, there), indexing="ij"))
    c = size - a - b
    keep = (c >= a) & (a >= b) & (left[np.clip(c, 0, size)] > 0)
    patterns = np.stack([a, b, c], 1)[keep]
    if len(patterns):
        # Multiplicative updates lower the squared error and never leave the non-negative range.
        target = left.astype(float)
        target[0] = 0
        used = patterns > 0
        repeats = np.full(len(patterns), target.sum() / len(patterns) / 2)
        wish = (target[patterns] * used).sum(1)
        for _ in range(rounds):
            made = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), size + 1)
            repeats *= wish / np.maximum((made[patterns] * used).sum(1), 1e-9)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.5:
                break
            lengths, counts = np.unique(patterns[k][used[k]], return_counts=True)
            times = min(round(repeats[k]), int((left[lengths] // counts).min()))
            if times:
                left[lengths] -= times * counts
                plan.append((times, dict(zip(lengths.tolist(), counts.tolist(), strict=True))))
    while left[1:].any():
        pattern, space, rest = {}, size, left.copy()
        while space and len(fitting := np.flatnonzero(rest[1 : space + 1])):
            longest = int(fitting[-1]) + 1
            pattern[longest] = min(space // longest, int(rest[longest]))
            space -= longest * pattern[longest]
            rest[longest] = 0
        times = min(int(left[n]) // m for n, m in pattern.items())
        for n, m in pattern.items():
            left[n] -= times * m
        plan.append((times, pattern))
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset, pieces a sequence): where the pieces of each length go, by rank."""
    rows, ranks, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append((length, ranks.get(length, 0), sequence, offset, count))
            ranks[length] = ranks.get(length, 0) + times * count
            offset += length * count
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, key: str = "doc_id", length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences hold at most ``length`` tokens, without gaps.

    The driver sees only counts: pieces by length and by a salt that splits
    frequent lengths, so that no task ranks more than about a million of them.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    total = pieces.count()
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(key, "piece"), F.lit(total // 1_000_000 + 8)))
    groups = salted.groupBy("length", "salt").count().toPandas().sort_values(["length", "salt"])
    groups["before"] = groups.groupby("length")["count"].cumsum() - groups["count"]
    histogram = np.bincount(groups["length"], groups["count"], length + 1).round().astype(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((groups.set_index(["length", "salt"])["before"], places(fit_patterns(histogram))))
    in_group = Window.partitionBy("length", "salt").orderBy(key, "piece")
    ranked = salted.withColumn("rank", F.row_number().over(in_group) - 1)

    def place(frames):
        before, table = shared.value
        edges = table[:, 0] << 40 | table[:, 1]
        for frame in frames:
            if len(frame):
                n = frame["length"].to_numpy()
                rank = frame["rank"].to_numpy() + before.reindex(pd.MultiIndex.from_frame(frame[["length", "salt"]])).to_numpy()
                row = table[np.searchsorted(edges, n << 40 | rank, "right") - 1]
                k = rank - row[:, 1]
                yield frame.drop(columns=["salt", "rank"]).assign(sequence_id=row[:, 2] + k // row[:, 4], offset=row[:, 3] + k % row[:, 4] * n)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInPandas(place, schema + ", sequence_id long, offset long")
