"""Prepare a document table for training: five stages from raw documents to packed sequences.

Each stage is a function of (spark, docs, data_dir) that works on all documents
its predecessor kept. Results are written as Parquet and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import decontaminate, langid, ngramjoin, packing, wordrepeats
from tabml.llm.queries import tokenizer_file
from tabml.session import new_folder
from tabml.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or a likely language go."""
    language, score = free_name(docs, "language"), free_name(docs, "language_score")
    found = langid.identify(docs, langid.fit(docs), language=language, score=score)
    return found.where((F.col(language) != langid.UNKNOWN) & (F.col(score) >= 0.5)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = ngramjoin.similar_documents(docs)
    later = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go. ``n_chars`` follows the text.

    Documents that share an id stay whole.
    """
    cut = free_name(docs, "cut")
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shorter = (wordrepeats.remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", F.struct("n_words", "n_removed", "kept").alias(cut))
               .join(shared, "doc_id", "left_anti"))
    changed = docs.join(shorter, "doc_id", "left").where(F.col(cut).isNull() | (F.col(f"{cut}.n_removed") < F.col(f"{cut}.n_words")))
    new = {"text": F.when(F.col(cut).isNotNull(), F.col(f"{cut}.kept")).otherwise(F.col("text")),
           "n_chars": F.when(F.col(cut).isNotNull(), F.length(f"{cut}.kept").cast("long")).otherwise(F.col("n_chars"))}
    return changed.select(*(new[c].alias(c) if c in new else c for c in docs.columns))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    items = decontaminate.split_items(read_table(spark, data_dir, "benchmark"))
    leaks = decontaminate.contaminated(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
