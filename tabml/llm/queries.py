"""The text operators applied to the whole tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import (
    alignment, bagsearch, byterepeats, decontaminate, langid, ngramjoin, packing, quality, tokenfiles, toxicity, urlfilter, vectorjoin, wordrepeats,
)
from tabml.llm.frames import held_out
from tabml.session import new_folder
from tabml.sources.tables import read_table

#: Rules for URLs, by host and path; the longest one that fits decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names, by default the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    network = quality.fit(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = quality.score(docs.select("doc_id", "text"), network, threshold=0.3)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share three quarters of their five-word shingles."""
    return ngramjoin.similar_documents(read_table(spark, data_dir, "documents"), size=5, percent=75)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page's URL. The number in a URL names its document, whose quality label is the page's."""
    pages, labels = (read_table(spark, data_dir, t) for t in ("pages", "labels"))
    document = F.regexp_extract("url", r"/(\d{1,18})(?:\D|$)", 1).try_cast("long")
    good = labels.select(F.col("doc_id").alias("document"), F.col("quality").alias("good"))
    labelled = pages.select("page_id", "url", document.alias("document")).join(good, "document", "left")
    return urlfilter.judge_urls(labelled, URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = langid.fit(docs.where(~held_out("doc_id", 5, 0)))
    scored = langid.identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with a cosine of 0.9 or more."""
    return vectorjoin.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item."""
    items = decontaminate.split_items(read_table(spark, data_dir, "benchmark"))
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), items)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(), length=1024, end_id=2)
    return packing.pack(pieces, length=1024)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one has."""
    return wordrepeats.remove_repeated_passages(read_table(spark, data_dir, "documents"), length=50, with_text=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    network = toxicity.fit(docs, labels.where(~held_out("doc_id", 3, 1)))
    scored = toxicity.score(docs.select("doc_id", "text"), network, threshold=0.7)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return byterepeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=50, with_text=False)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document under the byte-level and the piece vocabulary."""
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from the files that hold them."""
    path = new_folder(spark, "token-files")
    tokenfiles.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfiles.with_checksums(tokenfiles.read_tokens(spark, path)).withColumnRenamed("key", "doc_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return bagsearch.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
