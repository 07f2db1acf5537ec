import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabml.llm import decontaminate, packing, urlfilter
from tabml.llm.queries import URL_RULES, tokenizer_file


def test_url_rules_and_templates(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/fr/1?x=/en/", "HTTP://EXAMPLE.com/de/2#top", "ftp://x.org/fr/", "http://y.org/en/3",
            None, "no address", "http://netx/", "http://q.net", "http://q.net/"]
    bad = [f"http://shop.example.org/spam/{k}" for k in range(60)] + [f"http://shop.example.org/news/{k}" for k in range(60)]
    rows = [(k, u, None) for k, u in enumerate(urls)] + [(100 + k, u, int("news" in u)) for k, u in enumerate(bad)]
    got = {r.page_id: r for r in urlfilter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), URL_RULES).collect()}
    assert [got[k].rule for k in range(len(urls))] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, "net/"]
    assert (got[2].host, got[2].path, got[5].host, got[6].path, got[8].path) == ("example.com", "/de/2", "", "", "")
    assert {got[100 + k].verdict for k in range(60)} == {"block"} and {got[160 + k].verdict for k in range(60)} == {"allow"}
    assert got[100].template == "spam/*"


def test_deep_paths_keep_their_last_names(spark):
    deep = "/".join("abcdefghijkl")
    rows = [(k, f"http://h.example.org/{deep}/{('spam', 'news')[k % 2]}/{k}", k % 2) for k in range(120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = {r.page_id: (r.verdict, r.template) for r in urlfilter.judge_urls(pages, URL_RULES).collect()}
    assert got == {k: (("block", f"{deep}/spam/*"), ("allow", f"{deep}/news/*"))[k % 2] for k in range(120)}
    assert urlfilter.judge_urls(pages.where("false"), URL_RULES).count() == 0


def test_leaks_are_found_inside_long_documents(spark, odd_documents, no_documents):
    words = [f"w{k}" for k in range(3000)]
    items = spark.createDataFrame([(1, " ".join(words[100:140])), (2, " ".join(words[2000:2050])), (3, None), (4, ""), (5, "unrelated words of no document at all")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[100:140]).upper() + "!"), (3, " ".join(words[100:115])), (4, None)],
                                 "doc_id long, text string")
    split = decontaminate.split_items(items)
    for shard in (8_000_000, 100):  # one index, and several
        got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, split, shard_bytes=shard).collect()}
        assert got == {(1, 1), (1, 2), (2, 1)}
    assert decontaminate.contaminated(odd_documents, split).count() == decontaminate.contaminated(no_documents, split).count() == 0
    assert decontaminate.contaminated(docs, split.where("false")).count() == 0


def test_scores_do_not_depend_on_the_number_of_shards(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"t{k}" for k in rng.zipf(1.3, 20 + n) % 400) for n in range(40)]
    items = decontaminate.split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    docs = spark.createDataFrame([(k, " ".join(t.split()[: len(t.split()) - 2])) for k, t in enumerate(texts)], "doc_id long, text string")
    one, several = ({(r.doc_id, r.item_id): round(r.score, 9) for r in decontaminate.contaminated(docs, items, shard_bytes=size).collect()}
                    for size in (8_000_000, 1000))
    assert one == several and len(one) > 20


def test_copies_of_long_items_are_found_at_any_place():
    import pyarrow as pa
    words = [f"w{k}" for k in range(900)]
    for length in (34, 64, 110, 200, 450):
        item = words[:length]
        index = decontaminate.build_index([1], pa.array([" ".join(item[: length * 4 // 5])]), pa.array([" ".join(item[length * 4 // 5 :])]))
        texts = pa.array([" ".join([*words[500 : 500 + k], *item, *words[600:800]]) for k in range(0, 70, 3)])
        assert {row for row, _ in decontaminate.find_items(index, texts, 0.6, 0.75)} == set(range(len(texts)))
        halves = pa.array([" ".join(item[: length // 2]), " ".join(item[length // 2 :])])
        assert not decontaminate.find_items(index, halves, 0.6, 0.75)


def test_copies_with_changed_words_are_found():
    import pyarrow as pa
    words = [f"w{k}" for k in range(300)]
    for length, most in ((15, 1), (30, 2), (59, 2), (120, 2)):
        item, cut = words[:length], length * 4 // 5
        index = decontaminate.build_index([1], pa.array([" ".join(item[:cut])]), pa.array([" ".join(item[cut:])]))
        changed = [{a, b} for a in range(length) for b in {a, a + most - 1} if b < length]
        texts = pa.array([" ".join([*words[200:240], *("other" if k in c else w for k, w in enumerate(item)), *words[240:]]) for c in changed])
        assert {row for row, _ in decontaminate.find_items(index, texts, 0.6, 0.75)} == set(range(len(texts)))
        other_answer = pa.array([" ".join([*item[:cut], *words[240:]])])
        assert not decontaminate.find_items(index, other_answer, 0.6, 0.75)


def test_words_in_order_equal_the_table_of_edits():
    rng = np.random.default_rng(3)
    for _ in range(200):
        part, around = (rng.integers(0, 4, n).astype(np.uint64) for n in rng.integers(1, 12, 2))
        row = [0] * (len(around) + 1)
        for k, word in enumerate(part, 1):
            above, row = row, [k]
            for j, other in enumerate(around, 1):
                row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
        assert abs(decontaminate.repeated_in_order(part, around) - (1 - min(row) / len(part))) < 1e-9


def test_retrieval_equals_scoring_every_item():
    import pyarrow as pa
    rng = np.random.default_rng(5)
    texts = [" ".join(f"t{k}" for k in rng.zipf(1.5, 12) % 50) for _ in range(90)]
    index = decontaminate.build_index(list(range(90)), pa.array(texts), pa.array([""] * 90))
    for _ in range(60):
        terms = sorted(set(rng.integers(0, len(index.terms), 12).tolist()))
        every = np.zeros(90)
        for t in terms:
            every[index.postings[t].items] += index.postings[t].weights
        got = dict(decontaminate.retrieve(index, terms, 0.4))
        assert set(got) == set(np.flatnonzero(every >= 0.4).tolist())


def test_packing_is_a_round_trip(spark, odd_documents, no_documents):
    # made-up texts that hold the string of the vocabulary's end token
    marked = [(100, "one<|endoftext|>two"), (101, "<|endoftext|>"), (102, "a  <|endoftext|><|endoftext|> \n b <|endoftext |>")]
    docs = odd_documents.where("doc_id is not null").select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file(), with_ids=True)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.collect():
        pieces = packed[packed["doc_id"] == row.doc_id].sort_values("piece")
        ids = np.concatenate(pieces["ids"].tolist())
        assert ids.tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert all(zlib.crc32(np.asarray(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces.itertuples())
        assert (pieces["length"].iloc[1:] == 1024).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]] and sequence["length"].sum() <= 1024
    assert packing.pack(packing.token_pieces(no_documents, tokenizer_file())).count() == 0


def test_patterns_use_every_piece_once():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 1025, 5000), minlength=1025)
    plan, used = packing.fit_patterns(histogram), np.zeros(1025, int)
    for times, pattern in plan:
        assert sum(n * c for n, c in pattern.items()) <= 1024
        for n, c in pattern.items():
            used[n] += times * c
    total = (histogram * np.arange(1025)).sum()
    assert (used == histogram).all() and sum(t for t, _ in plan) <= 1.02 * total / 1024


def test_stages_leave_columns_of_the_same_name_alone(spark, data_root, odd_documents):
    clashing = ["kept", "n_words", "n_removed", "found_language", "language_score", "cut", "count"]
    docs = odd_documents.withColumn("n_chars", F.length("text").cast("long")).select("*", *[F.lit(f"own {c}").alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.01")
        rows = kept.collect()
        assert kept.columns == docs.columns and rows, name
        assert all(r[c] == f"own {c}" for r in rows for c in clashing)


def test_documents_that_share_an_id_keep_their_own_text(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [(1, " ".join(words[:80])), (2, " ".join([*words[:80], *words[100:120]])), (2, " ".join(words[200:280])), (3, " ".join([*words[:80], "end"]))]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts], "doc_id long, text string, n_chars long")
    got = sorted((r.doc_id, r.text) for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect())
    assert got == sorted([*texts[:3], (3, "end")])


def test_every_stage_takes_odd_and_no_rows(spark, data_root, odd_documents, no_documents):
    for rows in (odd_documents, no_documents):
        docs = rows.withColumn("n_chars", F.length("text").cast("long"))
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, f"{data_root}/sf0.01")
            assert kept.count() >= 0
            if name != "packing":
                assert kept.columns == docs.columns
                docs = kept.checkpoint()
