import hashlib
import re

import numpy as np

from tabml.llm.byterepeats import remove_repeated_bytes
from tabml.llm.components import connected_components
from tabml.llm.ngramjoin import similar_documents
from tabml.llm.vectorjoin import Forest, near_vectors
from tabml.llm.wordrepeats import remove_repeated_passages

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def covered(rows, split, length):
    """For every document, which units an earlier document's windows cover."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        units = split(text)
        flags, own = [False] * len(units), set()
        for k in range(len(units) - length + 1):
            window = hashlib.md5(repr(units[k : k + length]).encode()).digest()
            own.add(window)
            if window in seen:
                flags[k : k + length] = [True] * length
        seen |= own
        out[key] = units, flags
    return out


def keyed(df, longest=1_000_000):
    return [(r.doc_id, r.text if len(r.text or "") < longest else r.text[:1] * 1000) for r in df.collect() if r.doc_id is not None]


def test_repeated_passages_equal_brute_force(spark, odd_documents, no_documents):
    got = {r.doc_id: r for r in remove_repeated_passages(odd_documents).collect()}
    for key, (words, flags) in covered(keyed(odd_documents), words_of, 50).items():
        kept = b" ".join(w for w, f in zip(words, flags, strict=True) if not f)
        assert (got[key].n_words, got[key].n_removed) == (len(words), sum(flags))
        assert got[key].kept_sha256 == hashlib.sha256(kept).hexdigest()
        if sum(flags):
            assert words_of(got[key].kept) == kept.split()
    assert got[None].n_removed == 0
    assert remove_repeated_passages(no_documents).count() == 0


def test_repeated_bytes_equal_brute_force(spark, odd_documents, no_documents):
    got = {r.doc_id: r for r in remove_repeated_bytes(odd_documents).collect()}
    for key, (data, flags) in covered(keyed(odd_documents, 100_000), lambda t: (t or "").encode(), 50).items():
        if key == 13:  # shortened for the brute force; nothing else is made of one letter
            assert got[key].n_removed == 0
            continue
        kept = bytes(b for b, f in zip(data, flags, strict=True) if not f)
        spans = len(re.findall("1+", "".join("01"[f] for f in flags)))
        assert (got[key].n_bytes, got[key].n_removed, got[key].n_spans, bytes(got[key].kept)) == (len(data), sum(flags), spans, kept)
    assert remove_repeated_bytes(no_documents).count() == 0


def test_similar_documents_equal_brute_force(spark, odd_documents, no_documents):
    sets = {}
    for key, text in keyed(odd_documents):
        words = words_of(text.translate({c: c + 32 for c in range(65, 91)}) if text else text)
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    got = {r.doc_id: r for r in similar_documents(odd_documents).collect()}
    assert {k: r.component_id for k, r in got.items() if k is not None} == part
    assert all(got[k].n_shingles == len(s) for k, s in sets.items())
    assert got[None].component_id is None
    assert similar_documents(no_documents).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    near = np.repeat(base[:10], 6, axis=0) + 0.1 * rng.standard_normal((60, 16))
    vectors = np.concatenate([base, near, near[:7] * 3])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500 + k, v) for k, v in enumerate(odd)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits, part = units @ units.T >= 0.9, np.arange(len(vectors))
    for _ in part:
        part = np.array([part[h].min() for h in hits])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(df, block=25).collect()}
    assert len(got) == len(rows)
    assert all((got[k].n_links, got[k].component_id) == (hits[k].sum() - 1, part[k]) for k in range(len(vectors)))
    assert all(got[500 + k].n_links == 0 and got[500 + k].kept for k in range(len(odd)))
    assert near_vectors(df.where("false")).count() == 0


def test_large_group_of_vectors_needs_few_links():
    a, b = (x.ravel() for x in np.indices((1500, 1500)))
    assert len(Forest(1500).join(a, b)) == 1499
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 400, (2, 300))
    links, part = Forest(400).join(a, b), {k: {k} for k in range(400)}
    for x, y in zip(a, b):
        merged = part[x] | part[y]
        part.update(dict.fromkeys(merged, merged))
    assert len(links) == 400 - len({min(p) for p in part.values()}) and {(x, y) for x, y in links} <= set(zip(a.tolist(), b.tolist()))


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 140)}
