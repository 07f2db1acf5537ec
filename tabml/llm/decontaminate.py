"""Benchmark decontamination: find training passages that repeat benchmark items.

The items form an inverted index with BM25 weights, long ones as several
overlapping pieces. Every passage of every training text is a query, and all
pieces whose score reaches the threshold are retrieved by WAND with block
maxima. A hit counts if the text around the passage repeats both the item's
question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabml.llm.text import chunks, window_hashes, word_bounds, word_hashes
from tabml.session import ensure_checkpoint_dir

#: Words in a passage, and from one passage's start to the next one's.
PASSAGE, STRIDE = 64, 32
#: Words in an item's piece: wherever a copy of it begins, one passage holds all of it.
PIECE = PASSAGE - STRIDE + 1
#: Pieces in a block of a posting list.
BLOCK = 16
#: Ranges of pieces for which a passage's best possible score is worked out before the search.
RANGES = 128
SHINGLE = 5
#: Lower case for A-Z; ASCII punctuation becomes white space.
PLAIN = np.array([ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)] + [*range(128, 256)], np.uint8)


@dataclass
class Postings:
    """One term's pieces in order with their weights, the largest weight of each block, and of all."""

    items: list[int]
    weights: list[float]
    block_best: list[float]
    best: float


@dataclass
class ItemIndex:
    """Terms in order, their best weights in each range of pieces, and their postings; each piece's item.

    ``parts`` are the words of each item's question and answer.
    """

    terms: np.ndarray
    range_best: np.ndarray
    postings: list[Postings]
    owners: list[int]
    ids: list
    parts: list[tuple[np.ndarray, np.ndarray]]


def plain_words(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's words, without case and punctuation."""
    out = []
    for _, _, flat, offsets in chunks(texts):
        flat = PLAIN[flat]
        starts, ends, firsts = word_bounds(flat, offsets)
        hashes = word_hashes(flat, starts, ends)
        out += [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return out


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of runs of five words; fewer words count as one run, none as no run."""
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def pieces(words: np.ndarray) -> list[np.ndarray]:
    """Evenly spread runs of at most ``PIECE`` words that cover all ``words`` and overlap by half or more."""
    last = max(0, len(words) - PIECE)
    return [words[k : k + PIECE] for k in np.linspace(0, last, 1 - (-last // (PIECE // 2))).astype(int)]


@dataclass
class Frequencies:
    """How many items there are, their mean length in words, and how many of them have each of the sorted ``terms``."""

    items: int
    mean: float
    terms: np.ndarray
    seen: np.ndarray


def build_index(ids: list, questions: pa.Array, answers: pa.Array, k1: float = 1.2, b: float = 0.75,
                frequencies: Frequencies | None = None) -> ItemIndex:
    """Index the items' words. Weights are BM25 weights as shares of what a whole piece would score.

    If the items are only some of a benchmark's, ``frequencies`` are those of all.
    """
    parts = list(zip(plain_words(questions), plain_words(answers), strict=True))
    words = [np.concatenate(p) for p in parts]
    total, mean = len(words), sum(map(len, words)) / max(1, len(words))
    terms, seen = np.unique(np.concatenate([np.unique(w) for w in words] or [np.zeros(0, np.uint64)]), return_counts=True)
    if frequencies:
        total, mean, seen = frequencies.items, frequencies.mean, frequencies.seen[np.searchsorted(frequencies.terms, terms)]
    rarity = np.log1p((total - seen + 0.5) / (seen + 0.5))
    lists: list[tuple[list[int], list[float]]] = [([], []) for _ in terms]
    split = [(item, piece) for item, own in enumerate(words) for piece in pieces(own)]
    for number, (_, own) in enumerate(split):
        if len(own):
            used, counts = np.unique(own, return_counts=True)
            places = np.searchsorted(terms, used)
            weights = rarity[places] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * len(own) / max(1.0, mean)))
            for place, weight in zip(places, weights / weights.sum(), strict=True):
                lists[place][0].append(number)
                lists[place][1].append(float(weight))
    postings = [Postings(i, w, [max(w[k : k + BLOCK]) for k in range(0, len(w), BLOCK)], max(w)) for i, w in lists]
    ranges = max(1, min(RANGES, len(split) // 2))
    range_best = np.zeros((len(terms), ranges), np.float32)
    for row, p in zip(range_best, postings, strict=True):
        np.maximum.at(row, np.array(p.items) * ranges // len(split), p.weights)
    return ItemIndex(terms, range_best, postings, [item for item, _ in split], ids, parts)


def retrieve(index: ItemIndex, terms: list[int], threshold: float) -> list[tuple[int, float]]:
    """All pieces whose summed weights over the distinct ``terms`` reach ``threshold``, with their scores."""
    cursors = [[index.postings[t].items[0], 0, index.postings[t]] for t in terms]
    found = []
    while cursors:
        cursors.sort(key=lambda c: c[0])
        bound, pivot = 0.0, None
        for k, (item, _, postings) in enumerate(cursors):
            bound += postings.best
            if bound >= threshold - 1e-12:
                pivot = item
                last = k
                break
        if pivot is None:
            break
        while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
            last += 1
        blocks, until = 0.0, cursors[last + 1][0] if last + 1 < len(cursors) else len(index.owners)
        for cursor in cursors[: last + 1]:
            place = bisect_left(cursor[2].items, pivot, cursor[1])
            if place < len(cursor[2].items):
                blocks += cursor[2].block_best[place // BLOCK]
                end = (place // BLOCK + 1) * BLOCK
                until = min(until, cursor[2].items[end] if end < len(cursor[2].items) else until)
        if blocks >= threshold - 1e-12:
            score = 0.0
            for cursor in cursors[: last + 1]:
                place = bisect_left(cursor[2].items, pivot, cursor[1])
                if place < len(cursor[2].items) and cursor[2].items[place] == pivot:
                    score += cursor[2].weights[place]
            if score >= threshold - 1e-12:
                found.append((pivot, score))
            until = pivot + 1
        for cursor in cursors[: last + 1]:  # no piece before ``until`` can reach the threshold any more
            cursor[1] = bisect_left(cursor[2].items, max(until, pivot + 1), cursor[1])
            cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else -1
        cursors = [c for c in cursors if c[0] >= 0]
    return found


def repeated_in_order(part: np.ndarray, around: np.ndarray) -> float:
    """Share of a part's words left after the fewest edits that turn it into some stretch of ``around``.

    A changed, missing or added word is one edit. The columns of the table of
    edit distances are kept as bits of whole numbers (Myers' algorithm).
    """
    places: dict[int, int] = {}
    for k, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every, last = (1 << len(part)) - 1, 1 << (len(part) - 1)
    more, less, edits = every, 0, len(part)
    fewest = edits
    for word in around.tolist():
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(across | more)), more & across
        edits += bool(up & last) - bool(down & last)
        fewest = min(fewest, edits)
        up, down, same = up << 1 & every, down << 1 & every, same | less
        more, less = down | (every & ~(same | up)), up & same
    return 1 - fewest / len(part)


def overlap(part: np.ndarray, around: np.ndarray) -> float:
    """Share of a question or answer that the text around a passage repeats; 1 for an empty part.

    It counts words in order or runs of five words, whichever gives more: an
    edit costs one word, and sentences may have moved.
    """
    if not len(part):
        return 1.0
    runs = float(np.isin(shingles(part), window_hashes(around, SHINGLE)).mean()) if len(part) >= SHINGLE else 0.0
    return runs if runs == 1 else max(runs, repeated_in_order(part, around))


def enough(part: np.ndarray, share: float, repeated: float) -> bool:
    """Whether ``share`` of a part reaches ``repeated`` in whole words, rounded down; one or two words must all be there."""
    return round(share * len(part), 6) >= max(min(len(part), 2), int(repeated * len(part)))


def possible_passages(index: ItemIndex, place: np.ndarray, known: np.ndarray, begin: np.ndarray, row: np.ndarray,
                      threshold: float) -> np.ndarray:
    """Passages for which some range of pieces may hold one that reaches the threshold.

    A passage is the half that begins at ``begin`` and the next one of the same
    row. Its bound in a range is the sum of its words' best weights there.
    """
    hits = np.flatnonzero(known)
    if not len(hits):
        return hits
    edges = np.searchsorted(hits, begin)
    filled = np.flatnonzero(np.diff(np.append(edges, len(hits))))
    sums = np.zeros((len(begin) + 1, index.range_best.shape[1]), np.float32)
    sums[filled] = np.add.reduceat(index.range_best.take(place[hits], axis=0), edges[filled], axis=0)
    sums[:-1][np.append(row[1:] == row[:-1], False)] += sums[1:][np.append(row[1:] == row[:-1], False)]
    return np.flatnonzero(sums[:-1].max(1) >= threshold - 1e-4)


def find_items(index: ItemIndex, texts: pa.Array, threshold: float, repeated: float) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Verified (row, item) pairs of a batch with the best score and the overlaps of question and answer."""
    found = {}
    for first, _, flat, offsets in chunks(texts):
        flat = PLAIN[flat]
        starts, ends, firsts = word_bounds(flat, offsets)
        words = word_hashes(flat, starts, ends)
        place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
        known = index.terms[place] == words
        halves = np.maximum(1, -(-np.diff(firsts) // STRIDE))
        row = np.repeat(np.arange(len(halves)), halves)
        begin = firsts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(halves) - halves, halves)) * STRIDE
        for k in possible_passages(index, place, known, begin, row, threshold):
            span = slice(begin[k], min(begin[k] + PASSAGE, firsts[row[k] + 1]))
            terms = np.unique(place[span][known[span]])
            if index.range_best.take(terms, axis=0).sum(0).max() < threshold - 1e-4:  # without repeated words
                continue
            best = {}
            for piece, score in retrieve(index, terms.tolist(), threshold):
                best[index.owners[piece]] = max(score, best.get(index.owners[piece], 0))
            for item, score in best.items():
                pair = (first + int(row[k]), item)
                if score > found.get(pair, (0,))[0]:
                    margin = max(PASSAGE, sum(map(len, index.parts[item])))  # the passage may hold the item's first or last words
                    near = words[max(firsts[row[k]], begin[k] - margin) : min(firsts[row[k] + 1], begin[k] + PASSAGE + margin)]
                    shares = [overlap(part, near) for part in index.parts[item]]
                    if all(enough(part, share, repeated) for part, share in zip(index.parts[item], shares, strict=True)):
                        found[pair] = (score, *shares)
    return found


def shard_frequencies(items: DataFrame, question: str, answer: str, shard: Column) -> Callable[[int], Frequencies]:
    """Counts over all items, worked out once; the function returned fetches those of one shard's words."""
    def run(batches):
        for batch in batches:
            words = [np.concatenate(p) for p in zip(plain_words(batch.column(1)), plain_words(batch.column(2)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))], names=["shard", "length", "terms"])

    ensure_checkpoint_dir(items.sparkSession)
    counted = items.select(shard.cast("long"), question, answer).mapInArrow(run, "shard long, length long, terms array<long>")
    total, mean = counted.agg(F.count("*"), F.avg("length")).first()
    seen = counted.select("shard", F.explode("terms").alias("term")).groupBy("term", "shard").count().groupBy("term").agg(
        F.sum("count").alias("seen"), F.collect_list("shard").alias("shards")).checkpoint()

    def of_shard(number: int) -> Frequencies:
        own = seen.where(F.array_contains("shards", F.lit(number).cast("long"))).select("term", "seen").toArrow()
        terms, counts = own.column(0).to_numpy().view(np.uint64), own.column(1).to_numpy()
        order = np.argsort(terms)
        return Frequencies(total, mean, terms[order], counts[order])

    return of_shard


def contaminated(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id",
                 question: str = "question", answer: str = "answer", threshold: float = 0.6, repeated: float = 0.75,
                 shard_bytes: int = 8_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item it repeats: both keys, ``score`` and the two overlaps.

    ``threshold`` is the share of its own BM25 score that a passage must reach
    for an item, or for a piece of a long one, ``repeated`` the share of the question and of the answer that must
    be near it. Larger benchmarks are split into shards of about
    ``shard_bytes``, so that an index never outgrows a broadcast. Null and
    empty texts and items match nothing.
    """
    size = F.coalesce(F.octet_length(question), F.lit(0)) + F.coalesce(F.octet_length(answer), F.lit(0))
    shards = -(-(items.agg(F.sum(size)).first()[0] or 1) // shard_bytes)
    schema = StructType([docs.schema[key], StructField(item, items.schema[item].dataType), StructField("score", DoubleType()),
                         StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType())])
    parts, own = None, F.pmod(F.xxhash64(item, question, answer), F.lit(shards))
    frequencies = shard_frequencies(items, question, answer, own) if shards > 1 else lambda _: None
    for shard in range(shards):
        rows = items.where(own == shard).select(item, question, answer).toArrow()
        index = build_index(rows.column(0).to_pylist(), rows.column(1).combine_chunks(), rows.column(2).combine_chunks(),
                            frequencies=frequencies(shard))
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            for batch in batches:
                index = shared.value
                found = find_items(index, batch.column(text), threshold, repeated) if len(index.terms) else {}
                keys = batch.column(key).take(pa.array([r for r, _ in found], pa.int64()))
                columns = [[v[k] for v in found.values()] for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([index.ids[i] for _, i in found], rows_type), *(pa.array(c, pa.float64()) for c in columns)],
                    names=schema.names)

        rows_type = rows.column(0).type
        matches = docs.select(key, text).mapInArrow(run, schema)
        parts = matches if parts is None else parts.union(matches)
    return parts


def split_items(items: DataFrame, text: str = "text", answer_share: float = 0.2) -> DataFrame:
    """Benchmark items given as one text, split into ``question`` and ``answer``: the last fifth of the words."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.floor(F.size("words") * (1 - answer_share)).cast("int")
    return items.withColumn("words", words).withColumn("question", F.array_join(F.slice("words", 1, cut), " ")).withColumn(
        "answer", F.array_join(F.slice("words", cut + 1, F.size("words")), " ")).drop("words")
