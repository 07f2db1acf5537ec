"""Ranked word search: the documents that best match each of a set of items, by an integer BM25.

Only words of the items can add to a score, so documents are cut down to these.
Documents with the same words, counts and length penalty get the same scores
for every item. They form a class that is scored once, and its members with the
lowest keys stand for it. Classes are found by a hash, then compared in full.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.text import ASCII_LOWER, chunks, word_bounds

#: Letters, digits and all bytes of other characters as they are in lower case; the other bytes as spaces.
TERM_BYTES = np.where([chr(b).isalnum() or b > 127 for b in range(256)], ASCII_LOWER, 0x20).astype(np.uint8)
#: Bytes of text whose words are looked up at a time; a single longer text is taken whole.
BATCH_BYTES = 1 << 20
#: Scores that are held at a time.
HELD_SCORES = 1 << 21


def terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' terms end to end, and the number of terms of each text."""
    _, _, flat, offsets = next(chunks(column, 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    lowered = TERM_BYTES[flat]
    starts, ends, first = word_bounds(lowered, offsets)
    bounds = np.append(0, np.cumsum(ends - starts))
    data = pa.py_buffer(lowered[lowered != 0x20])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), data]), np.diff(first)


@dataclass
class Items:
    """Items and their vocabulary: item k has each of its terms ``times`` times, listed by term."""

    keys: list
    vocabulary: pa.Array
    first: np.ndarray   # where each term's places in the next two arrays begin
    item: np.ndarray
    times: np.ndarray
    weight: np.ndarray | None = None

    @classmethod
    def of(cls, keys: list, texts: list[str | None]) -> Items:
        found, counts = terms(pa.array(texts, pa.string()))
        coded = found.dictionary_encode()
        owner = np.repeat(np.arange(len(keys)), counts)
        pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * len(keys) + owner, return_counts=True)
        term = pairs // max(len(keys), 1)
        return cls(keys, coded.dictionary, np.searchsorted(term, np.arange(len(coded.dictionary) + 1)), pairs % max(len(keys), 1), times)

    def bags(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For rows of text: row, term and count of each known term in a text, and the number of all terms of each text."""
        found, counts = terms(column)
        known = pc.index_in(found, value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(counts)), counts)[known >= 0]
        pairs, times = np.unique(row * len(self.vocabulary) + known[known >= 0], return_counts=True)
        return pairs // max(len(self.vocabulary), 1), pairs % max(len(self.vocabulary), 1), times, counts


@dataclass
class Best:
    """The ``k`` best documents of each item so far, equal scores by ascending key."""

    items: Items
    k: int

    def __post_init__(self):
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.items.keys)

    def add(self, bags: np.ndarray, ends: np.ndarray, penalty: np.ndarray, members: np.ndarray, class_of: np.ndarray) -> None:
        """Score classes given by (term, count) rows up to each of ``ends``, and enter their members."""
        items, owner = self.items, np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        term, times = bags[:, 0].astype(np.int64), bags[:, 1].astype(np.int64)
        worth = items.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * penalty[owner]))
        many = items.first[term + 1] - items.first[term]
        at = np.repeat(items.first[term] - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
        scores = np.zeros((len(items.keys), len(ends)), np.int64)
        np.add.at(scores.reshape(-1), items.item[at] * len(ends) + np.repeat(owner, many), items.times[at] * np.repeat(worth, many))
        for n, row in enumerate(scores):
            old_scores, old_keys = self.found[n]
            least = max(1, int(old_scores[-1]) if len(old_scores) == self.k else 1,
                        int(np.partition(row, -self.k)[-self.k]) if len(row) > self.k else 1)
            new = np.flatnonzero((row >= least)[class_of])
            if len(new):
                score, key = np.append(old_scores, row[class_of[new]]), np.append(old_keys, members[new])
                order = np.lexsort((key, -score))[: self.k]
                self.found[n] = score[order], key[order]


def _corpus_counts(docs: DataFrame, text: str, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents that hold each term of the items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    size = len(items.vocabulary)

    def run(batches):
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for a, b, _, _ in chunks(batch.column(0), BATCH_BYTES):
                _, term, _, counts = shared.value.bags(batch.column(0).slice(a, b - a))
                total += np.append(np.bincount(term, minlength=size), [np.count_nonzero(counts), counts.sum()])
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["place", "n"])

    total = np.zeros(size + 2, np.int64)
    for row in docs.select(text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


def _rank_block(docs: DataFrame, items: Items, text: str, key: str, k: int) -> DataFrame:
    """The ``k`` best documents of each of these items: place of the item, key and score."""
    context = docs.sparkSession.sparkContext
    documents, length, holding = _corpus_counts(docs, text, items)
    items.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    shared = context.broadcast(items)

    def restrict(batches):
        for batch in batches:
            for a, b, _, _ in chunks(batch.column(1), BATCH_BYTES):
                row, term, times, counts = shared.value.bags(batch.column(1).slice(a, b - a))
                values, place = np.unique(counts, return_inverse=True)
                penalty = np.array([25 + 75 * int(n) * documents // max(length, 1) for n in values], np.int64)[place]
                bounds = 8 * np.searchsorted(row, np.arange(b - a + 1))
                data = np.stack([term, times], 1).astype(np.int32)
                bag = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(penalty), bag], names=["member", "penalty", "bag"])
                yield out.filter(pa.array(np.diff(bounds) > 0))

    def score(batches):
        best = Best(shared.value, k)
        step = max(1, HELD_SCORES // max(len(shared.value.keys), 1))
        for batch in batches:
            first = batch.column("place").to_numpy() == 1  # members of a class follow each other
            first[:1] = True
            class_of, heads = np.cumsum(first) - 1, np.flatnonzero(first)
            members = batch.column("member").to_numpy()
            for a in range(0, len(heads), step):
                some = heads[a : a + step]
                rows = slice(*np.searchsorted(class_of, [a, a + len(some)]))
                bags = batch.column("bag").take(pa.array(some))
                ends = np.frombuffer(bags.buffers()[1], np.int32)[bags.offset : bags.offset + len(bags) + 1]
                pairs = np.frombuffer(bags.buffers()[2], np.int32)[ends[0] // 4 : ends[-1] // 4].reshape(-1, 2)
                best.add(pairs, (ends[1:] - ends[0]) // 8, batch.column("penalty").to_numpy()[some], members[rows], class_of[rows] - a)
        for n, (scores, keys) in enumerate(best.found):
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), n)), pa.array(keys), pa.array(scores)], names=["item", key, "score"])

    same = ["hash", "penalty", "bag"]
    bags = (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(restrict, "member long, penalty long, bag binary")
            .select(F.xxhash64("penalty", "bag").alias("hash"), "*"))
    members = bags.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("member"))).where(F.col("place") <= k)
    found = members.mapInArrow(score, f"item long, `{key}` long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", item: str = "item_id",
                   item_text: str = "text", block_bytes: int = 8_000_000) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score`` of the ``k`` best documents with a score above 0 for each item.

    A term is a run of letters and digits, A-Z in lower case, and each
    character beyond ASCII counts as a letter. ``key`` is an integer. Documents
    without a key count for the statistics and are never returned; null texts
    have no terms. Equal rows of ``items`` are one item. Items are taken in
    blocks of about ``block_bytes`` of text, each with a pass of its own over
    the documents, so the driver and the workers hold one block.
    """
    spark = docs.sparkSession
    stated = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = int(stated.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // block_bytes + 1
    kind = items.schema[item].dataType.simpleString()
    result = None
    for block in range(blocks):
        rows = stated.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        model = Items.of([r["item"] for r in rows], [r["text"] for r in rows])
        names = spark.createDataFrame(list(enumerate(model.keys)), f"item long, name {kind}")
        ranked = (_rank_block(docs, model, text, key, k).join(F.broadcast(names), "item")
                  .select(F.col("name").alias(item), F.col("rank").cast("int").alias("rank"), key, "score"))
        result = ranked if result is None else result.unionByName(ranked)
    return result
