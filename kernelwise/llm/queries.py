"""The operators applied to the tables of one folder, each a function (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.llm.conversation_trie import prefix_trie
from kernelwise.llm.cross_polytope import nearest_by_cosine
from kernelwise.llm.language import identify_language, train_languages
from kernelwise.llm.maxscore import top_inner_products
from kernelwise.llm.packing import Limits, pack_texts
from kernelwise.llm.phrases import mine_phrases
from kernelwise.llm.pieces import piece_vocabulary, segment_rows
from kernelwise.llm.quality import quality_score, train_quality
from kernelwise.llm.repeated_text import remove_repeats
from kernelwise.llm.shards import finite_vectors
from kernelwise.llm.simhash import near_duplicates
from kernelwise.llm.token_files import token_file_round_trip
from kernelwise.llm.tokens import tokenizer_json
from kernelwise.llm.toxicity import toxicity_score, train_toxicity
from kernelwise.llm.url_rules import judge_urls

#: host, path, verdict
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id; nothing is learnt from them."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    limits = Limits(segments=1024)  # as many as there are tokens, so only tokens count
    return pack_texts(table(spark, folder, "documents"), tokenizer_json(), limits=limits).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each document's token ids, as read back from the files written."""
    documents = token_file_round_trip(table(spark, folder, "documents"), tokenizer_json())
    return documents.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings by cosine of every fiftieth embedding."""
    near = nearest_by_cosine(table(spark, folder, "embeddings"), F.col("id") % 50 == 0, 5)
    return near.withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from labels of documents that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_toxicity(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of each document, and whether it gives back the text."""
    sampled = segment_rows(table(spark, folder, "documents"), piece_vocabulary())
    return sampled.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "lossless")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = train_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify_language(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"
    )


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with the others."""
    whole = F.transform("vector", lambda x: F.floor(1024 * x).cast("double"))
    vectors = finite_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding").select("id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("id") % 100 == 0, 10).withColumnRenamed("id", "vec_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", F.col("url_host").alias("host"), F.col("url_path").alias("path"),
        F.col("url_rule").alias("rule"), F.col("url_verdict").alias("verdict"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest document that it is linked to."""
    found = near_duplicates(table(spark, folder, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    found = remove_repeats(table(spark, folder, "documents"), width=100)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix trie of the conversations, each begun with up to five turns of the first one of its hundred."""
    base, shared = F.expr("conv - conv % 100"), F.crc32(F.col("conv").cast("string").cast("binary")) % 6
    return prefix_trie(table(spark, folder, "conversations"), base, shared, most_shared=5)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language in the documents."""
    return mine_phrases(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text, learnt from labels of documents that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    machine = train_quality(documents, labels.where(~held_out()), metadata=("n_chars",))
    score = quality_score(machine, F.col("text"), F.col("n_chars")).alias("score")
    scored = documents.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
