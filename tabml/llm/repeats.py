"""Find every run of text that also occurs in an earlier document, without comparing documents in pairs.

A window is a fixed number of consecutive units (bytes or words). Each window
is filed under its rarest-looking part: the smallest hash among the short grams
inside it. Equal windows have equal parts, and neighbouring windows mostly
share one, so whole stretches travel together:

1. grams that only one document has are dropped;
2. the stretches under the remaining grams meet by gram, and equal ones from
   one task are sent once;
3. an operator-specific suffix structure tells which windows are equal, and so
   the earliest document of each;
4. the covered byte ranges go back to their documents.

Values travel as packed arrays, a row for each pair of tasks. The number of
buckets follows ``spark.sql.shuffle.partitions``, which must suit the input's
size, as for any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.text import chunks, contained, mix64, window_hashes, word_hashes

PACKED = "bucket int, keys binary, docs binary, starts binary, ends binary, texts binary"
NAMES = ["bucket", "keys", "docs", "starts", "ends", "texts"]
TYPES = {"keys": np.uint64, "docs": np.int64, "starts": np.int32, "ends": np.int32, "texts": np.uint8}

#: The part of a hash that serves as a key. Two keys that meet by chance cost a comparison, never a wrong result.
KEY_BITS = np.uint64(0xFFFFFFFFFF000000)

#: Keys that a task holds before it sends them on.
HELD_KEYS = 1_000_000

#: Units of a run of texts: their hashes, their first and end bytes, and each text's first unit (and the count).
Units = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Given units, window starts, window length and groups that windows can only be equal within, a group for each
#: window such that exactly the equal ones share it.
Grouping = Callable[[np.ndarray, np.ndarray, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What a window consists of and how equal ones are found."""

    read: Callable[[np.ndarray, np.ndarray], Units]
    group: Grouping
    length: int
    gram: int


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    out = values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    count = len(values) - width + 1
    return np.minimum(out[:count], out[width - span : width - span + count])


def stretches(codes: np.ndarray, firsts: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under one gram: its hash, the text, and the first and the end unit they cover."""
    empty = np.zeros(0, np.int64)
    if len(codes) < windows.length:
        return empty.astype(np.uint64), empty, empty, empty
    least = sliding_minimum(window_hashes(codes, windows.gram), windows.length - windows.gram + 1)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[: len(least)]
    whole = np.arange(len(least)) + windows.length <= firsts[text + 1]
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    begin = np.flatnonzero(new)
    return least[begin] & KEY_BITS, text[begin], begin, np.flatnonzero(last) + windows.length


def pack(buckets: np.ndarray, count: int, **arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that occurs, with the arrays' values that go there.

    ``texts``, if given, holds the bytes of all entries end to end; their lengths are those from start to end.
    It is compressed, since it makes up most of what is shuffled.
    """
    if not len(buckets):
        return
    texts = arrays.pop("texts", None)
    arrays = {k: v.astype(TYPES[k]) for k, v in arrays.items()}
    order = np.argsort(buckets, kind="stable")
    edges = np.searchsorted(buckets[order], np.arange(count + 1))
    filled = [b for b in range(count) if edges[b] < edges[b + 1]]
    columns = {k: [by_byte(v[order[edges[b] : edges[b + 1]]]) for b in filled] for k, v in arrays.items()}
    if texts is not None:
        lengths = arrays["ends"].astype(np.int64) - arrays["starts"]
        source, compress = np.cumsum(lengths) - lengths, zstandard.ZstdCompressor(level=1).compress
        columns["texts"] = [compress(gather(texts, source[rows], lengths[rows]).tobytes())
                            for rows in (order[edges[b] : edges[b + 1]] for b in filled)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int32()), *(pa.array(columns.get(k, [b""] * len(filled)), pa.binary()) for k in NAMES[1:])], names=NAMES)


def by_byte(values: np.ndarray) -> bytes:
    """All values' first bytes, then their second ones and so on: what they have in common compresses well that way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """The values that ``by_byte`` took apart."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pieces of a flat array end to end."""
    return flat[np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)]


def unpack(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The named arrays of all rows end to end."""
    expand = zstandard.ZstdDecompressor().decompress
    out = []
    for name in names:
        values = table.column(name).to_pylist()
        if name == "texts":
            out.append(np.frombuffer(b"".join(expand(v) for v in values if v), np.uint8))
        else:
            out.append(np.concatenate([np.zeros(0, TYPES[name]), *(from_bytes(v, TYPES[name]) for v in values if v)]))
    return out


def as_table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Packed rows as one table, with the right columns even if there are none."""
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in NAMES[1:])])
    return pa.Table.from_batches(list(batches), schema)


def key_bucket(keys: np.ndarray, count: int) -> np.ndarray:
    """The bucket where all documents with a key meet."""
    return (keys >> np.uint64(24)).astype(np.int64) % count


def document_bucket(docs: np.ndarray, count: int) -> np.ndarray:
    """The bucket where a document's text and all findings about it meet."""
    return (mix64(docs.astype(np.uint64)) % np.uint64(count)).astype(np.int64)


def keys_by_bucket(texts: DataFrame, read_keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], count: int) -> DataFrame:
    """Keys found in texts, by bucket, with their documents. Of a key that several documents at hand share, one entry stays.

    ``read_keys`` gives the keys of a run of texts and the text of each. What
    they already show to be shared goes straight to its documents' buckets,
    so that a frequent key never fills one task; ``starts`` marks it.
    """

    def packed(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, docs = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        once = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
        keys, docs = keys[once[: len(keys)]], docs[once[: len(keys)]]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        several = ~new | np.append(~new[1:], False)[: len(keys)]
        by_doc = np.flatnonzero(new)[np.argsort(docs[new], kind="stable")]
        yield from pack(key_bucket(keys[by_doc], count), count, keys=keys[by_doc], docs=docs[by_doc])
        yield from pack(document_bucket(docs[several], count), count, keys=keys[several], docs=docs[several],
                        starts=np.ones(several.sum(), np.int32))

    def run(batches):
        for batch in batches:
            ids, found = np.asarray(batch.column(0), np.int64), []
            for first, _, flat, offsets in chunks(batch.column(1)):
                keys, text = read_keys(flat, offsets)
                found.append((keys, ids[first + text]))
                if sum(len(k) for k, _ in found) > HELD_KEYS:
                    yield from packed(found)
                    found = []
            if found:
                yield from packed(found)

    return texts.mapInArrow(run, PACKED)


def shared_keys(keys: DataFrame, count: int) -> DataFrame:
    """Pairs of a key and a document for keys of several documents, by the document's bucket."""

    def run(table: pa.Table) -> pa.Table:
        known = pa.compute.greater(pa.compute.binary_length(table.column("starts")), 0)
        sure_keys, sure_docs = unpack(table.filter(known), "keys", "docs")
        keys, docs = unpack(table.filter(pa.compute.invert(known)), "keys", "docs")
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]
        shared = order[same[1:] | same[:-1]]
        keys, docs = np.concatenate([sure_keys, keys[shared]]), np.concatenate([sure_docs, docs[shared]])
        return as_table(pack(document_bucket(docs, count), count, keys=keys, docs=docs))

    return keys.groupBy("bucket").applyInArrow(run, PACKED)


def _stretches_by_gram(texts: DataFrame, shared: DataFrame, windows: Windows, count: int) -> DataFrame:
    """The text under shared grams, by gram. Equal stretches of one bucket are sent once, from their first document.

    The later documents' ranges are settled by that and travel on as ranges without text.
    """

    def run(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        keys, docs = unpack(pairs, "keys", "docs")
        wanted, found = np.unique(mix64(keys ^ mix64(docs.astype(np.uint64)))), []
        ids, _, values = documents_of(documents)
        for first, _, flat, offsets in chunks(values) if len(wanted) else []:
            codes, starts, ends, firsts = windows.read(flat, offsets)
            keys, text, begin, end = stretches(codes, firsts, windows)
            pair = mix64(keys ^ mix64(ids[first + text].astype(np.uint64)))
            hit = contained(pair, wanted)
            keys, text, begin, end = keys[hit], text[hit], starts[begin[hit]].astype(np.int64), ends[end[hit] - 1].astype(np.int64)
            found.append((keys, ids[first + text], begin - offsets[text], end - offsets[text], word_hashes(flat, begin, end),
                          gather(flat, begin, end - begin)))
        if not found:
            return as_table(iter(()))
        keys, docs, begin, end, content, bytes_ = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((docs, content))
        new = np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
        least = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        sent = np.zeros(len(keys), bool)
        sent[order] = docs[order] == least
        settled, bucket = ~sent, key_bucket(keys, count)
        rows = list(pack(bucket[sent], count, keys=keys[sent], docs=docs[sent], starts=begin[sent], ends=end[sent],
                         texts=bytes_[np.repeat(sent, end - begin)]))
        rows += pack(document_bucket(docs[settled], count), count, docs=docs[settled], starts=begin[settled], ends=end[settled])
        return as_table(iter(rows))

    return by_document_bucket(texts, count).groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(run, PACKED)


def by_document_bucket(texts: DataFrame, count: int) -> DataFrame:
    """Keys and texts of all documents, packed by the documents' bucket; ``keys`` marks those without a key."""

    def run(batches):
        for batch in batches:
            ids, unkeyed = np.asarray(batch.column(0).fill_null(0), np.int64), np.asarray(batch.column(0).is_null())
            for first, end, flat, offsets in chunks(batch.column(1), 1 << 22):
                own = ids[first:end]
                yield from pack(document_bucket(own, count), count, keys=unkeyed[first:end], docs=own,
                                starts=np.zeros(len(own)), ends=np.diff(offsets), texts=flat)

    return texts.mapInArrow(run, PACKED)


def documents_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The documents of a bucket: ids, which of them have none, and texts as bytes."""
    unkeyed, docs, lengths, flat = unpack(table, "keys", "docs", "ends", "texts")
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return docs, unkeyed > 0, pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _repeated_ranges(found: DataFrame, windows: Windows, count: int) -> DataFrame:
    """Byte ranges covered by windows that an earlier document has, by the document's bucket."""

    def run(table: pa.Table) -> pa.Table:
        texts = pa.compute.greater(pa.compute.binary_length(table.column("texts")), 0)
        ranges = [unpack(table.filter(pa.compute.invert(texts)), "docs", "starts", "ends")]
        keys, docs, starts, ends, flat = unpack(table.filter(texts), "keys", "docs", "starts", "ends", "texts")
        lengths = ends.astype(np.int64) - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
        order = order[~new | np.append(~new[1:], False)[: len(keys)]]  # a gram that stands alone here repeats nothing
        edges = np.append(np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])), len(order)) if len(order) else [0]
        sizes = np.cumsum(lengths[order])
        k = 0
        while k < len(edges) - 1:  # as many grams at a time as make up about a megabyte
            before = sizes[edges[k]] - lengths[order[edges[k]]]
            end = max(k + 1, int(np.searchsorted(sizes[np.asarray(edges[1:]) - 1], before + (1 << 20), "right")))
            rows = order[edges[k] : edges[end]]
            k = end
            part = lengths[rows]
            own = np.concatenate([[0], np.cumsum(part)])
            some = gather(flat, offsets[rows], part)
            codes, first_bytes, end_bytes, firsts = windows.read(some, own)
            counts = np.diff(firsts) - windows.length + 1
            entry = np.repeat(np.arange(len(rows)), counts)
            begin = firsts[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
            gram = np.unique(keys[rows], return_inverse=True)[1]
            group = windows.group(codes, begin, windows.length, gram[entry])
            earliest = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, group, docs[rows][entry])
            hit = np.flatnonzero(earliest[group] < docs[rows][entry])
            if len(hit):  # neighbouring windows make one range
                new = np.append(True, (np.diff(hit) > 1) | (np.diff(entry[hit]) != 0))
                a, b = hit[new], hit[np.append(new[1:], True)]
                shift = starts[rows][entry[a]] - own[entry[a]]
                ranges.append([docs[rows][entry[a]], first_bytes[begin[a]] + shift, end_bytes[begin[b] + windows.length - 1] + shift])
        ids, begin, end = (np.concatenate(x) for x in zip(*ranges, strict=True))
        return as_table(pack(document_bucket(ids, count), count, docs=ids, starts=begin, ends=end))

    return found.groupBy("bucket").applyInArrow(run, PACKED)


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges joined where they overlap or touch, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def rewrite_repeats(docs: DataFrame, text: str, key: str, windows: Windows, fields: str,
                    rewrite: Callable[[bytes, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """``key`` and ``fields`` for every document, made by ``rewrite`` from its UTF-8 bytes and its repeated ranges.

    A range is repeated if windows cover it that also start in a document with
    a smaller key, which must be an integer. Null text counts as empty. A
    document without a key has no repeated range and is none for others.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias(key), text)

    def grams(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, _, _, firsts = windows.read(flat, offsets)
        return stretches(codes, firsts, windows)[:2]

    keyed = texts.where(F.col(key).isNotNull())
    shared = shared_keys(keys_by_bucket(keyed, grams, count), count)
    ranges = _repeated_ranges(_stretches_by_gram(keyed, shared, windows, count), windows, count)
    schema = f"{key} long, {fields}"
    names, kinds = zip(*(part.split() for part in schema.split(", ")), strict=True)
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k] for k in kinds]

    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        ids, starts, ends = unpack(found, "docs", "starts", "ends")
        order = np.argsort(ids, kind="stable")
        ids, starts, ends = ids[order], starts[order], ends[order]
        rows = []
        docs, unkeyed, values = documents_of(documents)
        for doc, alone, value in zip(docs.tolist(), unkeyed.tolist(), values, strict=True):
            a, b = (0, 0) if alone else np.searchsorted(ids, [doc, doc + 1])
            rows.append((None if alone else doc, *rewrite(value.as_py(), *merged_ranges(starts[a:b], ends[a:b]))))
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    return by_document_bucket(texts, count).groupBy("bucket").cogroup(ranges.groupBy("bucket")).applyInArrow(run, schema)
