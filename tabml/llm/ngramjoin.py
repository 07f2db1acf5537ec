"""Group documents whose sets of word n-grams overlap: an exact Jaccard join.

Two sets can only be similar if they share one of their first n-grams in a
common order (prefix filter), where frequent n-grams come last. Documents that
meet that way are told apart by parity sketches: each n-gram flips one bit, so
two sets differ in at least as many n-grams as their sketches in bits. What
remains are families of likely copies. Within a family a T-occurrence search
decides: every set is looked up in the inverted lists of the others, short
lists are merged, and long ones are only probed for candidates (DivideSkip).
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.components import connected_components
from tabml.llm.repeats import (KEY_BITS, PACKED, as_table, by_document_bucket, document_bucket, documents_of, key_bucket,
                               keys_by_bucket, pack, shared_keys, unpack)
from tabml.llm.text import ASCII_LOWER, chunks, contained, mix64, window_hashes, word_bounds, word_hashes
from tabml.session import ensure_checkpoint_dir


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct n-grams, sorted within each text, and where each text's begin.

    Case of A-Z does not matter. A text with fewer words has all of them as its one n-gram.
    """
    flat = ASCII_LOWER[flat]
    starts, ends, firsts = word_bounds(flat, offsets)
    words = word_hashes(flat, starts, ends)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    hashes = window_hashes(words, size)
    whole = np.arange(len(hashes)) + size <= firsts[text[: len(hashes)] + 1]
    short = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < size))
    alone = [mix64(window_hashes(words[firsts[k] : firsts[k + 1]], int(firsts[k + 1] - firsts[k])) + np.uint64(1)) for k in short]
    hashes = np.concatenate([hashes[whole], *alone])
    text = np.concatenate([text[: len(whole)][whole], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def frequent_shingles(texts: DataFrame, size: int, sample: int = 4000, least: int = 3) -> np.ndarray:
    """N-grams that at least ``least`` of about ``sample`` documents have.

    They only set the order of n-grams, so a sample costs no result. Its bound
    also bounds the broadcast.
    """
    total = texts.count()
    some = texts.where(F.pmod(F.xxhash64(F.lit("order"), texts.columns[0]), F.lit(max(1, total // sample))) == 0).toArrow()
    sets = [shingle_sets(flat, offsets, size)[0] for _, _, flat, offsets in chunks(some.column(1))]
    hashes, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
    return hashes[counts >= least]


def prefixes(hashes: np.ndarray, begins: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text that a similar one must share at least one of, and their texts."""
    sizes = np.diff(begins)
    text = np.repeat(np.arange(len(sizes)), sizes)
    known = contained(hashes, frequent)
    order = np.lexsort((mix64(hashes), known, text))
    place = np.arange(len(hashes)) - begins[text]
    keep = place < (sizes - -(-sizes * percent // 100) + 1)[text]
    return hashes[order][keep] & KEY_BITS, text[keep]


def sketch(hashes: np.ndarray) -> bytes:
    """Parities of the set's n-grams by hash, in a power of two of bits, at least as many as n-grams and 64."""
    bits = max(64, 1 << int(len(hashes) - 1).bit_length())
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """Whether two sets, given as (size, sketch bits, sketch), can reach the similarity. Never false for those that do."""
    (n, bits, x), (m, other_bits, y) = (a, b) if a[1] >= b[1] else (b, a)
    if 100 * min(n, m) < percent * max(n, m):
        return False
    while bits > other_bits:  # fold the longer sketch
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return (100 + percent) * (x ^ y).bit_count() <= (100 - percent) * (n + m)


class Parts:
    """Disjoint sets of items that links merge."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, item):
        while (up := self.parent.get(item, item)) != item:
            self.parent[item] = self.parent.get(up, up)
            item = up
        return item

    def link(self, a, b) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def likely_links(keys: np.ndarray, docs: np.ndarray, sets: dict[int, tuple[int, int, int]], least: dict[int, int],
                 percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents with a common key whose sketches do not rule out their similarity.

    ``least`` is each document's smallest key. Two documents with the same one
    meet under it, so only there is their link reported.
    """
    order = np.lexsort((docs, keys))
    parts, links, seen = Parts(), [], set()
    for key, rows in groupby(zip(keys[order].tolist(), docs[order].tolist(), strict=True), key=lambda r: r[0]):
        members = tuple(doc for _, doc in rows)
        if len(members) < 2 or members in seen:
            continue
        seen.add(members)
        for doc in members[1:]:
            if parts.root(doc) != parts.root(members[0]) and may_be_similar(sets[doc], sets[members[0]], percent):
                parts.link(doc, members[0])
                if least[doc] == key or least[doc] != least[members[0]]:
                    links.append((doc, members[0]))
        apart = [d for d in members if parts.root(d) != parts.root(members[0])]
        by_size = sorted(members, key=lambda d: sets[d][0])
        sizes = np.array([sets[d][0] for d in by_size])
        for doc in apart:
            n = sets[doc][0]
            for other in by_size[np.searchsorted(sizes * 100, n * percent) : np.searchsorted(sizes * percent, n * 100, "right")]:
                if parts.root(doc) != parts.root(other) and may_be_similar(sets[doc], sets[other], percent):
                    parts.link(doc, other)
                    if least[doc] == key or least[doc] != least[other]:
                        links.append((doc, other))
    return links


def overlapping(query: np.ndarray, lists: dict[int, np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sets that share enough n-grams with ``query``, by their place in the inverted ``lists``.

    The threshold T follows from the sizes; the smallest one possible serves
    the merge. Up to T-1 of the longest lists are set aside; who reaches T in
    total must be in T minus their number of the others, and is then probed.
    """
    needed = -(-percent * (len(query) + sizes) // (100 + percent))
    least = int(max(1, -(-percent * len(query) // 100)))
    own = sorted((lists[h] for h in query.tolist() if h in lists), key=len, reverse=True)
    if len(own) < least:
        return np.zeros(0, np.int64)
    longest = len(own[0])
    aside = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)))
    while aside and len(own[aside - 1]) <= 8:  # short lists are cheaper to merge
        aside //= 2
    short = own[aside:]
    if sum(map(len, short)) < 64:  # a heap for a handful, counting for more
        merged = [(k, len(list(g))) for k, g in groupby(heapq.merge(*(x.tolist() for x in short)))]
        found, shared = (np.array([m[k] for m in merged], np.int64) for k in (0, 1))
    else:
        counts = np.bincount(np.concatenate(short), minlength=len(sizes))
        found = np.flatnonzero(counts)
        shared = counts[found]
    keep = shared >= np.maximum(1, needed[found] - aside)
    found, shared = found[keep], shared[keep]
    for long in own[:aside]:
        if not len(found):
            break
        shared = shared + (long[np.minimum(np.searchsorted(long, found), len(long) - 1)] == found)
    return found[shared >= needed[found]]


def family_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets of one family that similar pairs connect."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.lexsort((owner, every))
    hashes, first = np.unique(every[order], return_index=True)
    lists = dict(zip(hashes.tolist(), np.split(owner[order], first[1:]), strict=True))
    sizes, parts, links = np.array([len(s) for s in sets]), Parts(), []
    left = len(sets) - 1
    for k, own in enumerate(sets):
        if not left:
            break
        for other in overlapping(own, lists, sizes, percent).tolist():
            if parts.link(k, other):
                links.append((ids[k], ids[other]))
                left -= 1
    return links


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 75,
                      block: int = 1024) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document; the key must be an integer.

    Documents link when ``percent`` of the n-grams of both together are in
    both; ``component_id`` is the smallest key reachable by links. Texts that
    are null or have no words have no n-grams and link with nothing, nor do
    documents without a key. Copies are
    compared once, and families beyond ``block`` documents in pairs of blocks.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts = every.where("id is not null")
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, size))

    def read_prefixes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return prefixes(*shingle_sets(flat, offsets, size), frequent.value, percent)

    def describe(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        """Shared keys by bucket, and each document's size and sketch where its keys go. Equal sets link at once."""
        keys, owners = unpack(pairs, "keys", "docs")
        wanted = np.unique(mix64(keys ^ mix64(owners.astype(np.uint64))))
        ids, _, values = documents_of(documents)
        found, first_of, links = [], {}, []
        sizes, sketches = {}, {}
        order = np.argsort(ids, kind="stable")
        for first, _, flat, offsets in chunks(values.take(pa.array(order))):
            own = ids[order[first : first + len(offsets) - 1]]
            hashes, begins = shingle_sets(flat, offsets, size)
            keys, text = prefixes(hashes, begins, frequent.value, percent)
            pair = mix64(keys ^ mix64(own[text].astype(np.uint64)))
            hit, described = contained(pair, wanted), np.zeros(len(own), bool)
            for k in np.unique(text[hit]).tolist():
                grams = hashes[begins[k] : begins[k + 1]]
                content = (len(grams), int(np.bitwise_xor.reduce(mix64(grams))), int(grams.sum()))
                doc = int(own[k])
                if (same := first_of.setdefault(content, doc)) != doc:
                    links.append((doc, same))
                else:
                    sizes[doc], sketches[doc], described[k] = len(grams), sketch(grams), True
            chosen = hit & described[text]
            found.append((keys[chosen], own[text][chosen]))
        rows = []
        if found:
            keys, owners = (np.concatenate(x) for x in zip(*found, strict=True))
            rows += pack(key_bucket(keys, count), count, keys=keys, docs=owners)
            places = np.unique(np.stack([key_bucket(keys, count), owners], 1), axis=0)
            order = np.lexsort((keys, owners))
            known, at = np.unique(owners[order], return_index=True)
            least = keys[order][at][np.searchsorted(known, places[:, 1])]
            n = np.array([sizes[d] for d in places[:, 1].tolist()], np.int64)
            flat = [sketches[d] for d in places[:, 1].tolist()]
            rows += pack(places[:, 0], count, keys=least, docs=places[:, 1], starts=n, ends=n + [len(s) for s in flat],
                         texts=np.frombuffer(b"".join(flat), np.uint8))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        rows += pack(document_bucket(a, count), count, keys=b.astype(np.uint64), docs=a, starts=np.zeros(len(a)))  # settled links
        return as_table(iter(rows))

    def meet(table: pa.Table) -> pa.Table:
        """Settled and likely links."""
        settled = pa.compute.greater(pa.compute.binary_length(table.column("starts")), 0)
        described = pa.compute.greater(pa.compute.binary_length(table.column("texts")), 0)
        settled = pa.compute.and_not(settled, described)
        b, a = unpack(table.filter(settled), "keys", "docs")
        least, members, n, ends, flat = unpack(table.filter(described), "keys", "docs", "starts", "ends", "texts")
        edges = np.concatenate([[0], np.cumsum(ends - n)]).tolist()
        flat = flat.tobytes()
        sets = {d: (int(k), 8 * (y - x), int.from_bytes(flat[x:y], "little"))
                for d, k, x, y in zip(members.tolist(), n, edges[:-1], edges[1:], strict=True)}
        keys, owners = unpack(table.filter(pa.compute.invert(pa.compute.or_(settled, described))), "keys", "docs")
        likely = np.array(likely_links(keys, owners, sets, dict(zip(members.tolist(), least.tolist(), strict=True)), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": np.concatenate([a, likely[:, 0]]), "b": np.concatenate([b.astype(np.int64), likely[:, 1]]),
                         "sure": np.arange(len(a) + len(likely)) < len(a)})

    shared = shared_keys(keys_by_bucket(texts, read_prefixes, count), count)
    described = by_document_bucket(texts, count).groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(describe, PACKED)
    links = described.groupBy("bucket").applyInArrow(meet, "a long, b long, sure boolean").checkpoint()
    families = connected_components(links.where("not sure"), "a", "b")
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own, last = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.col("blocks") - 1
    members = families.join(sizes, "component").withColumn("own", own).select(
        F.col("node").alias("id"), "component", "own", F.explode(F.sequence(F.lit(0), last)).alias("other"))
    cells = members.select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    by_id = cells.groupBy("id").agg(F.collect_set("cell").alias("cells"))

    def read_sets(batches):
        for batch in batches:
            for first, end, flat, offsets in chunks(batch.column(1)):
                hashes, begins = shingle_sets(flat, offsets, size)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first), sets],
                                                 names=["id", "cells", "grams"])

    def search(table: pa.Table) -> pa.Table:
        found = []
        rows = sorted(zip(table.column("cell").to_pylist(), table.column("id").to_pylist(), range(len(table)), strict=True))
        grams = table.column("grams")
        for _, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            found += family_links([r[1] for r in group], [np.frombuffer(grams[r[2]].as_py(), np.uint64) for r in group], percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    sets = texts.join(by_id, "id").select("id", "text", "cells").mapInArrow(read_sets, "id long, cells array<long>, grams binary")
    placed = sets.select("id", F.explode("cells").alias("cell"), "grams").withColumn("bucket", F.pmod("cell", F.lit(4 * count)))
    similar = placed.groupBy("bucket").applyInArrow(search, "a long, b long")
    parts = connected_components(similar.union(links.where("sure").select("a", "b")), "a", "b")

    def sizes_of(batches):
        for batch in batches:
            n = [np.diff(shingle_sets(flat, offsets, size)[1]) for _, _, flat, offsets in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *n]))], names=["id", "n_shingles"])

    sized = every.mapInArrow(sizes_of, "id long, n_shingles long")
    return sized.join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
