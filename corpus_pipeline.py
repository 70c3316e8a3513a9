"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder) and works on all that its predecessor
kept; the folder holds the other tables (labels).  ``run`` writes the result
of each stage and reads it again, so a restart or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.llm.language import identify_language, train_languages
from kernelwise.llm.packing import pack_texts
from kernelwise.llm.repeated_text import remove_repeats
from kernelwise.llm.simhash import near_duplicates
from kernelwise.llm.tables import broadcast_if_small, one_row_a_key, written
from kernelwise.llm.tokens import tokenizer_json
from kernelwise.llm.toxicity import toxicity_score, train_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learnt from all labels."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select(*COLUMNS).where(toxicity_score(model, F.col("text")) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text reads like one of the languages in the corpus."""
    model = train_languages(docs)
    return docs.select(*COLUMNS).where(identify_language(model, F.col("text"))["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    docs = one_row_a_key(docs.select(*COLUMNS), "doc_id")
    groups = near_duplicates(docs, words=3, max_bits=3)
    others = written(groups.where("component_id <> doc_id").select("doc_id"))
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that an earlier one has; a text may end up empty."""
    docs = one_row_a_key(docs.select(*COLUMNS), "doc_id")
    kept = remove_repeats(docs, width=100, as_text=True).select("doc_id", F.col("kept").alias("text"))
    rest = docs.select("doc_id", "lang", "source")
    return rest.join(kept, "doc_id").select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 1,024 tokens."""
    return pack_texts(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed training sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
