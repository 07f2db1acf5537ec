"""Token ids of a corpus stored as ORC files in the order of the documents' keys.

A folder holds two tables. ``ids`` has one row a document: its key, its token
ids and the place of the first one within its part of the corpus. ORC packs the
ids with integer run-length encoding, readers share a file by its stripes, and
row indexes and Bloom filters on the key let a search for single documents skip
nearly all of them. ``parts`` has one row a part, with the number of ids before it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm.packing import encoder
from tabml.llm.text import chunks
from tabml.llm.vocabulary import byte_characters
from tabml.session import broadcast_if_small

#: Bytes of text that are encoded at a time; a single longer text is taken whole.
BATCH_BYTES = 1 << 23
#: Words whose ids are remembered; the memory starts anew beyond that.
REMEMBERED_WORDS = 1_000_000


class Memory:
    """Lists of ids under the strings they stand for, in the order of learning."""

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.learn = learn
        self.known: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The strings' ids end to end, and the number of ids of each string."""
        coded = strings.dictionary_encode()
        values = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.array([self.known.get(v, -1) for v in values], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            learned = [values[k] for k in new]
            ids, counts = self.learn(learned)
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(learned, places[new].tolist(), strict=True))
            self.ids = np.append(self.ids, ids.astype(np.int32))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(counts))
        place = places[coded.indices.to_numpy()]
        lengths = self.first[place + 1] - self.first[place]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.first[place] - before, lengths) + np.arange(int(lengths.sum()))], lengths


class WordEncoder:
    """Token ids of whole texts from the ids of their words, each encoded once.

    For tokenizers that drop white space, then split lower-case text by a
    pattern. Words of plain Latin letters and marks are split here, many at a
    time, and the model sees each piece once; other words go through the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, added: list[str]):
        self.tokenizer, self.characters = tokenizer, byte_characters()
        self.plain = regex.compile(r"[!-~\xa1-\u024f]+").fullmatch
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)").search
        self.pieces_of = regex.compile(f"{pattern}| ").findall
        self._forget()

    def _forget(self) -> None:
        self.words, self.pieces = Memory(self._learn_words), Memory(self._learn_pieces)

    def _learn_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        written = (p if p.isascii() else "".join(self.characters[b] for b in p.encode()) for p in pieces)
        found = [[] if p == " " else [token.id for token in self.tokenizer.model.tokenize(p)] for p in written]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found], np.int64)

    def _learn_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([self.plain(w) is not None and not self.added(w) for w in words], bool)
        order = np.argsort(~plain, kind="stable")
        few = [words[k] for k in order[plain.sum():]]
        rest = self.tokenizer.encode(few, is_pretokenized=True, add_special_tokens=False)
        pieces = self.pieces_of("".join(f"{words[k]} " for k in order[: plain.sum()]).lower())
        pieces = pa.array(pieces, pa.string())
        ids, lengths = self.pieces.look_up(pieces)
        ends = np.cumsum(lengths)[pc.equal(pieces, " ").to_numpy(zero_copy_only=False)]
        counts = np.append(np.diff(ends, prepend=0), np.bincount(np.array(rest.word_ids, np.int64), minlength=len(few)))
        ids, first, back = np.append(ids, np.array(rest.ids, np.int32)), np.cumsum(counts) - counts, np.argsort(order)
        lengths = counts[back]
        moved = np.repeat(first[back] - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(ids))
        return ids[moved], lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and the number of ids of each text."""
        if len(self.words.known) > REMEMBERED_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        ids, lengths = self.words.look_up(split.flatten())
        return ids, np.diff(np.append(0, np.cumsum(lengths))[split.offsets.to_numpy() - split.offsets[0].as_py()])


@cache
def batch_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from an array of texts to their ids end to end and the number of ids of each."""
    spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    changes = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers") or []]
    if (changes == ["NFC", "Replace", "Lowercase"] and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]):
        return WordEncoder(tokenizer, steps[0]["pattern"]["Regex"], [t["content"] for t in spec["added_tokens"]])
    encode = encoder(definition)

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(encode(t), np.int32) for t in texts.to_pylist()]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(ids) for ids in found], np.int64)

    return whole


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, text: str = "text", key: str = "doc_id", end_id: int = 2,
                 stripe_bytes: int = 64 << 20) -> None:
    """Write each text's token ids and ``end_id`` under the new folder ``path``, by ascending ``key``.

    Null text counts as empty. Rows without a key come first, and rows that
    share one follow a hash of their text. An empty table gives an empty folder
    that can be read. Texts are sorted before they are encoded, so no task holds
    more than a batch of ids. Only the driver reads the tokenizer file.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches):
        encode, part, place = batch_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b, _, _ in chunks(batch.column("text"), BATCH_BYTES):
                ids, counts = encode(batch.column("text").slice(a, b - a).fill_null(""))
                ends = np.cumsum(counts + 1)
                stored = np.full(len(ids) + len(counts), end_id, np.int32)
                stored[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), pa.array(np.full(b - a, part, np.int32)), pa.array(place + ends - counts - 1),
                     pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), stored)], names=["key", "part", "place", "ids"])
                place += int(ends[-1])

    stored = ordered.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, part int, place long, ids array<int>")
    options = {"orc.bloom.filter.columns": "key", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(stripe_bytes)}
    stored.write.options(**options).orc(f"{path}/ids", compression="zstd")
    totals = spark.read.orc(f"{path}/ids").groupBy("part").agg(F.max(F.col("place") + F.size("ids")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.orc(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` of every document, or only of those in ``keys``."""
    stored = spark.read.orc(f"{path}/ids")
    if keys is not None:
        stored = stored.where(F.col("key").isin(keys))
    parts = broadcast_if_small(spark.read.orc(f"{path}/parts"))
    return stored.join(parts, "part").select("key", (F.col("before") + F.col("place")).alias("start"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``n_tokens`` and ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit numbers, for ``ids``."""
    kept = [f for f in tokens.schema.fields if f.name != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_tokens long, ids_crc32 long"

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            flat = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                             names=[*(f.name for f in kept), "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, schema)
