"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes. Where a token of each ends at the
same byte, the text is cut into groups; between such places, tokens that share
bytes are linked. How often two ids are linked in the whole corpus tells which
tokens of the vocabularies mean the same.

Texts are worked on in chunks that fit into memory. Links are Arrow tables:
token lists are flattened, ends come from cumulative sums within each document,
and a join on document and end finds the shared ones. A chunk counts its own
pairs of ids. Spark adds these counts up and sends each chunk only the totals
of its pairs, so no task needs the counts of the corpus.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.packing import WORD_PATTERN
from tabml.llm.text import chunks, flat_bytes
from tabml.llm.vocabulary import by_id, byte_level_tokens, piece_bytes
from tabml.session import new_folder

#: Bytes of text that are aligned at a time; a single longer text is taken whole.
BATCH_BYTES = 1 << 19
#: Bytes of text whose pairs of ids are counted together.
CHUNK_BYTES = 1 << 24
PAIR = 1 << 32


class Aligner:
    """Tokens, groups and links of texts under a byte-level vocabulary (a) and a ``sentencepiece`` model (b)."""

    def __init__(self, definition: str, model: bytes):
        tokens = byte_level_tokens(definition)
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = by_id(tokens), piece_bytes(self.b)
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], pa.large_binary())

    @staticmethod
    def _same_bytes(ids: pa.Array, entries: pa.Array, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which documents' tokens, joined, are the bytes that ``flat`` has for them."""
        made, ends = flat_bytes(entries.take(ids.flatten()))
        bounds = ends[ids.offsets.to_numpy()]
        same = np.diff(bounds) == np.diff(offsets)
        if same.all() and np.array_equal(made, flat):
            return same
        return np.array([s and np.array_equal(made[a:b], flat[c:d]) for s, a, b, c, d in
                         zip(same, bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True)], bool)

    def _ends(self, ids: pa.Array, entries: pa.Array, name: str) -> pa.Table:
        """Document and end byte of every token, with its id."""
        flat, parent = ids.flatten(), pc.list_parent_indices(ids)
        running = np.append(0, pc.cumulative_sum(pc.binary_length(entries).take(flat)).to_numpy())
        before = running[ids.offsets.to_numpy()[:-1]]
        return pa.table({"doc": parent, "end": running[1:] - before[parent.to_numpy()], name: flat})

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray]:
        """Counts by document, groups written out, and document and pair of ids of every link, in order."""
        spaced = [f" {t}" if t else "" for t in texts.to_pylist()]
        ids_a = pa.array([self.a.encode_ordinary(t) for t in spaced], pa.list_(pa.int32()))
        ids_b = pa.array(self.b.encode([t[1:] for t in spaced], num_threads=1), pa.list_(pa.int32()))
        flat, offsets = flat_bytes(pa.array(spaced, pa.large_string()))
        usable = self._same_bytes(ids_a, self.bytes_a, flat, offsets) & self._same_bytes(ids_b, self.bytes_b, flat, offsets)
        if not usable.all():
            ids_a, ids_b = (pa.array([x if u else [] for x, u in zip(ids.to_pylist(), usable, strict=True)], ids.type) for ids in (ids_a, ids_b))
        table = (self._ends(ids_a, self.bytes_a, "a").join(self._ends(ids_b, self.bytes_b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
                 .sort_by([("doc", "ascending"), ("end", "ascending")]).combine_chunks())
        doc = table["doc"].to_numpy()
        has_a, has_b = (pc.is_valid(table[c]).to_numpy() for c in "ab")
        a, b = (pc.fill_null_backward(table[c]).to_numpy().astype(np.int64) for c in "ab")
        shared = has_a & has_b
        n_a, n_b, n_groups, n_links = (np.bincount(doc[rows], minlength=len(texts)) for rows in (has_a, has_b, shared, slice(None)))

        group = np.cumsum(shared) - shared
        in_a, in_b = (np.append(0, np.cumsum(np.bincount(group[has], minlength=int(shared.sum())))) for has in (has_a, has_b))
        order = np.zeros(int(n_a.sum() + n_b.sum()), np.int64)
        order[np.arange(has_a.sum()) + in_b[group[has_a]]] = a[has_a] + np.where(shared[has_a], self.size, 0)
        order[np.arange(has_b.sum()) + in_a[group[has_b] + 1]] = b[has_b] + np.where(shared[has_b], 2 * self.size, 0)
        written, places = flat_bytes(self.written.take(pa.array(order)))
        bounds = places[np.append(0, np.cumsum(n_a + n_b))]
        data = written.tobytes()
        groups = [data[x : y - 1] if y > x else b"" for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}, groups, doc, a * PAIR + b


@cache
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _counted(pairs: np.ndarray) -> pa.Table:
    return pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([("pair", "count")])


def _chunk_rows(chunk: int, keys: list[pa.Array], facts: list[pa.Table], counts: list[pa.Table], links: list[np.ndarray],
                lengths: np.ndarray, schema: pa.Schema):
    """The rows of one chunk's documents, their links as places in its table of pairs, and one row with that table."""
    total = pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("pair_count", "sum")])
    codes = pc.index_in(pa.array(np.concatenate(links)), value_set=total["pair"].combine_chunks()).to_numpy().astype(np.int32)
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
    table = pa.concat_tables(facts)
    columns = {"chunk": pa.array(np.full(len(table), chunk)), "key": pa.chunked_array(keys), **{c: table[c] for c in table.column_names},
               "links": pa.ListArray.from_arrays(bounds, codes)}
    rows = pa.table([columns[f.name] if f.name in columns else pa.nulls(len(table), f.type) for f in schema], schema=schema)
    own = {"chunk": [chunk], "pairs": [total["pair"].to_numpy()], "counts": [total["pair_count_sum"].to_numpy()]}
    yield from rows.to_batches(max_chunksize=1000)
    yield pa.record_batch([pa.array(own.get(f.name, [None]), f.type) for f in schema], schema=schema)


def aligned_chunks(docs: DataFrame, vocabulary_path: str, pieces_path: str, text: str = "text", key: str = "doc_id",
                   with_groups: bool = False) -> DataFrame:
    """A stored table of documents with their counts and links, and of each chunk's counted pairs of ids.

    Rows with ``pairs`` are chunks, all others are documents.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(pieces_path, "rb") as pieces:
        files = spark.sparkContext.broadcast((vocabulary.read(), pieces.read()))
    kind = docs.schema[key].dataType.simpleString()
    columns = (f"chunk long, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
               "links array<int>, pairs array<long>, counts array<long>")

    def run(batches):
        tool, chunk, schema = aligner(*files.value), TaskContext.get().partitionId() * PAIR, None
        held, size = [], 0
        for batch in batches:
            for a, b, flat, _ in chunks(batch.column("text"), BATCH_BYTES):
                counts, groups, doc, pairs = tool.align(batch.column("text").slice(a, b - a))
                facts = pa.table({**counts, "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups]})
                if with_groups:
                    facts = facts.append_column("groups", pa.array([g.decode() for g in groups], pa.string()))
                keys = batch.column("key").slice(a, b - a)
                schema = schema or pa.schema([("chunk", pa.int64()), ("key", keys.type), *((c, pa.int64()) for c in counts), ("groups_sha256", pa.string()),
                                              ("groups", pa.string()), ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
                held.append((keys, facts, _counted(pairs), pairs, counts["n_links"]))
                size += len(flat)
                if size >= CHUNK_BYTES:
                    yield from _chunk_rows(chunk, *map(list, zip(*(h[:4] for h in held), strict=True)), np.concatenate([h[4] for h in held]), schema)
                    held, size, chunk = [], 0, chunk + 1
        if held:
            yield from _chunk_rows(chunk, *map(list, zip(*(h[:4] for h in held), strict=True)), np.concatenate([h[4] for h in held]), schema)

    path = new_folder(spark, "aligned-tokens")
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, columns).write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def pair_counts(stored: DataFrame) -> DataFrame:
    """How many links of the corpus hold each ``pair`` of ids (``a`` and ``b``), and whether no other ``a`` has more with that ``b``."""
    counts = (stored.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))
              .withColumn("a", F.shiftright("pair", 32)).withColumn("b", F.col("pair").bitwiseAND(PAIR - 1)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, vocabulary_path: str, pieces_path: str, text: str = "text", key: str = "doc_id",
                 with_groups: bool = False) -> DataFrame:
    """Tokens, groups and links of every text under two tokenizers, and how common its links are in the corpus.

    Tokens are those of a space and the text; strings of special tokens count
    as plain text. Null and empty texts have no tokens, and neither has a text
    that one of the tokenizers changes. ``n_best`` counts the links whose pair
    is the commonest of its second id (ties included), and ``count_sum`` adds
    up how often each link's pair occurs. ``groups`` lists the groups as
    ``a1,a2|b1;a3|b2,b3`` if ``with_groups``. Rows are independent, so repeated
    keys do no harm. A single text is taken whole.
    """
    stored = aligned_chunks(docs, vocabulary_path, pieces_path, text, key, with_groups)
    kept = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *["groups"] * with_groups]
    rows = stored.where("pairs is null").select("chunk", *kept, "links")
    own = stored.where("pairs is not null").select(F.col("chunk").alias("owner"), F.posexplode("pairs").alias("place", "pair"))
    totals = own.join(pair_counts(stored).select("pair", "n", "best"), "pair").select("owner", "place", "n", "best")

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        n, best = np.zeros((2, right.num_rows), np.int64)
        n[right["place"].to_numpy()], best[right["place"].to_numpy()] = right["n"].to_numpy(), right["best"].to_numpy()
        sums = []
        for links in left["links"].chunks:
            codes, bounds = links.flatten().to_numpy(), links.offsets.to_numpy() - links.offsets[0].as_py()
            sums.append([np.diff(np.append(0, np.cumsum(values[codes]))[bounds]) for values in (n, best)])
        out = left.select(kept)
        for place, name in enumerate(("count_sum", "n_best")):
            out = out.append_column(name, pa.array(np.concatenate([np.zeros(0, np.int64), *(s[place] for s in sums)])))
        return out

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema.fields)
    return (rows.groupBy("chunk").cogroup(totals.groupBy("owner")).applyInArrow(add_up, f"{fields}, count_sum long, n_best long")
            .withColumnRenamed("key", key))
