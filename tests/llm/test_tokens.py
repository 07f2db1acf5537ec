import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm import alignment, bagsearch, tokenfiles
from tabml.llm.queries import ranked_documents, stored_tokens, tokenizer_file
from tabml.session import new_folder

#: Made-up texts that are awkward to tokenise: special tokens' strings, other scripts, characters that a tokenizer changes.
AWKWARD = ["one<|endoftext|>two <s></s>", "  two  spaces\n\n\ttab ", "ﬁne Ünïcödé ΣΑΣ é", "日本語 🙂🙂 ok", "a▁b", " x　y\x1cz\x85", "don't WE'RE 123abc!!!"]


@pytest.fixture(scope="module")
def texts(spark, odd_documents):
    return odd_documents.select("doc_id", "text", F.lit("x").alias("key"), F.lit(1).alias("part")).union(
        spark.createDataFrame([(1000 + k, t, "y", 2) for k, t in enumerate(AWKWARD)], "doc_id long, text string, key string, part int")).repartition(3)


def _links(a, b):
    """Pairs of ids that share bytes, and the groups, by walking along both sequences; tokens come as (id, bytes)."""
    links, groups, i, j, x, y = [], [([], [])], 0, 0, 0, 0
    while i < len(a) and j < len(b):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = x + len(a[i][1]), y + len(b[j][1])
        if end_a <= end_b:
            groups[-1][0].append(str(a[i][0]))
            x, i = end_a, i + 1
        if end_b <= end_a:
            groups[-1][1].append(str(b[j][0]))
            y, j = end_b, j + 1
        if end_a == end_b:
            groups.append(([], []))
    return links, ";".join(f"{','.join(g)}|{','.join(h)}" for g, h in groups[:-1])


def test_alignment_equals_walking_along_both_sequences(spark, texts, monkeypatch):
    first, second = Tokenizer.from_file(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    entries = {i: c for c, i in alignment.byte_level_tokens(open(tokenizer_file(), encoding="utf-8").read()).items()}
    pieces = alignment.piece_bytes(second).to_pylist()
    links, groups = [], []
    rows = texts.collect()
    for row in rows:
        whole = f" {row.text}" if row.text else ""
        a = [(i, entries[i]) for i in first.encode(whole, add_special_tokens=False).ids]
        b = [(i, pieces[i]) for i in (second.encode(row.text) if row.text else [])]
        right = all(b"".join(c for _, c in x) == whole.encode() for x in (a, b))
        found = _links(a, b) if right else ([], "")
        links.append(found[0])
        groups.append(found[1])
    counts, best = Counter(p for found in links for p in found), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = sorted((-1 if r.doc_id is None else r.doc_id, g, sum(counts[p] for p in found), sum(counts[p] == best[p[1]] for p in found), len(found))
                  for r, g, found in zip(rows, groups, links, strict=True))
    got = alignment.align_tokens(texts, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), with_groups=True).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.groups, r.count_sum, r.n_best, r.n_links) for r in got) == want
    assert alignment.align_tokens(texts.where("false"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stored_tokens_are_a_round_trip(spark, texts, vocabulary):
    path, tokenizer = new_folder(spark, "token-files"), Tokenizer.from_file(tokenizer_file(vocabulary))
    tokenfiles.write_tokens(texts, path, tokenizer_file(vocabulary), end_id=2)
    got = sorted(tokenfiles.read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in texts.collect()}
    assert [r.key for r in got] == sorted(want, key=lambda k: -1 if k is None else k)
    assert all(r.ids == want[r.key] for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got[:-1])]).tolist()
    sums = {r.key: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfiles.with_checksums(tokenfiles.read_tokens(spark, path)).collect()}
    assert all(sums[r.key] == (r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got)
    some = tokenfiles.read_tokens(spark, path, keys=[3, 1001])
    assert {(r.key, r.start) for r in some.collect()} == {(r.key, r.start) for r in got if r.key in (3, 1001)}
    assert "PushedFilters: [In(key" in some._jdf.queryExecution().toString()


def test_no_documents_give_readable_token_files(spark, texts):
    path = new_folder(spark, "token-files")
    tokenfiles.write_tokens(texts.where("false"), path, tokenizer_file("word_bpe_49k.json"))
    assert tokenfiles.with_checksums(tokenfiles.read_tokens(spark, path)).count() == 0


def test_random_texts_get_the_tokenizers_ids():
    import pyarrow as pa
    rng, parts = np.random.default_rng(4), ["A", "b", "'S", "'s", " ", "\t", "\x1c", "\x85", " ", "́", "é", "Σ", "ς", "İ", "日", "२", "1", ".", "<|endoftext|>", "\x00"]
    made = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 30, 3000)]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids, counts = tokenfiles.batch_encoder(open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())(pa.array(made))
    want = [e.ids for e in tokenizer.encode_batch(made, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def _brute_force_ranking(docs, items, k=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    bags = [(r.doc_id, Counter(term.findall((r.text or "").translate(lower)))) for r in docs]
    bags = [(key, bag, bag.total()) for key, bag in bags if bag]
    n, length, holding = len(bags), sum(b[2] for b in bags), Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item in items:
        query = Counter(term.findall((item.text or "").translate(lower)))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in query}
        scores = []
        for key, bag, size in bags:
            m = 25 + 75 * size * n // length
            scores.append((-sum(c * weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, c in query.items() if t in bag), key))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        out += [(item.item_id, rank, key, -score) for rank, (score, key) in enumerate(best, 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, texts, no_documents):
    copies = spark.range(2000, 2040).selectExpr("id as doc_id", "concat('quick WORD7 word9 ', cast(id % 2 as string)) as text", "'z' as key", "3 as part")
    docs = texts.union(copies)
    items = spark.createDataFrame([(1, "the QUICK quick fox"), (2, "word7 word9 word9"), (3, None), (4, "!!"), (5, "日本語"), (6, "nowhere to be found"), (2, "word7 word9 word9")],
                                  "item_id long, text string")
    want = _brute_force_ranking(docs.collect(), items.distinct().collect())
    for size in (8_000_000, 20):  # one block of items, and several
        got = bagsearch.best_documents(docs, items, block_bytes=size)
        assert sorted(map(tuple, got.collect())) == want
    assert bagsearch.best_documents(no_documents, items).count() == bagsearch.best_documents(docs, items.where("false")).count() == 0


def test_queries_cover_whole_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    assert sorted(map(tuple, ranked_documents(spark, sf001).collect())) == _brute_force_ranking(docs, set(items))
    stored = stored_tokens(spark, sf001).orderBy("start").collect()
    assert [r.doc_id for r in stored] == sorted(r.doc_id for r in docs)
    assert stored[-1].start == sum(r.n_tokens for r in stored[:-1])
