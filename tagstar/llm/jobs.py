"""Ready-made corpus jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
``embeddings.parquet`` (``vec_id, embedding``), ``labels.parquet``
(``doc_id, quality, toxic``) and ``benchmark.parquet`` (``item_id, text``).  The folder of tokenizer files comes from the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.llm.alignment import align_tokenizers
from tagstar.llm.exact import exact_duplicates
from tagstar.llm.leaks import find_leaks
from tagstar.llm.mixing import plan_mix
from tagstar.llm.packing import pack_sequences
from tagstar.llm.passages import remove_repeats
from tagstar.llm.quality import fit_grades, with_grades
from tagstar.llm.shards import number_slots, rendezvous_shard, shard_records
from tagstar.llm.simhash import simhash_duplicates
from tagstar.llm.token_files import token_index, write_token_files
from tagstar.llm.tokens import encode_texts
from tagstar.llm.toxicity import fit_toxicity, with_toxicity
from tagstar.llm.vectors import near_vectors
from tagstar.session import new_run_dir
from tagstar.sources.tables import read_source

SHARDS = 8
SEQUENCE_TOKENS = 4096
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight equal shards by document id, with the shard each document would have among nine.

    A digest of the text and a dense slot per shard let a reader check that
    every record arrived once.
    """
    equal = lambda n: dict.fromkeys(range(n), 1.0)
    text = F.coalesce("text", F.lit(""))
    sharded = shard_records(read_source(spark, source_dir, "documents"), "doc_id", equal(SHARDS)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard")
    return number_slots(sharded, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), equal(SHARDS + 1)).alias("grown_shard"))


def mix_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, beside its source's target."""
    return plan_mix(read_source(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), "places")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_duplicates(read_source(spark, source_dir, "documents"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Token sequences of up to 4096 ids for ``docs``: where each piece of each document lies."""
    spark = docs.sparkSession
    width = 4 * SEQUENCE_TOKENS
    ids = encode_texts(docs.select("doc_id", "text"), "text", tokenizer_file("word_bpe_49k.json"), end_id=1)
    last = F.floor((F.octet_length("ids") - 1) / width).cast("int")
    sums = F.transform(F.sequence(F.lit(0), last), lambda i: F.crc32(F.substring("ids", i * width + 1, F.lit(width))))
    path = f"{new_run_dir(spark, 'pack')}/lengths"
    ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), sums.alias("sums")).write.parquet(path)
    return pack_sequences(spark.read.parquet(path), "n_tokens", SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.get("sums", F.col("piece")).alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return pack_tokens(read_source(spark, source_dir, "documents"))


def write_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list every document's place and checksum."""
    path = f"{new_run_dir(spark, 'tokens')}/files"
    write_token_files(read_source(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_index(spark, path)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one that stays."""
    return exact_duplicates(read_source(spark, source_dir, "documents"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by id, is held out for evaluation."""
    docs = read_source(spark, source_dir, "documents")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_source(spark, source_dir, "labels").where(~held_out()))
    return with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that already stand in an earlier one."""
    return remove_repeats(read_source(spark, source_dir, "documents"))


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_source(spark, source_dir, "embeddings"))


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep.

    Grades come from two marks: 0 for low quality, 1 for good but toxic text,
    2 for good text.  Documents more likely than not to reach grade 1 are kept.
    """
    docs = read_source(spark, source_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = fit_grades(docs, read_source(spark, source_dir, "labels").select("doc_id", grade.alias("grade")), grades=3)
    return with_grades(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items."""
    found = find_leaks(read_source(spark, source_dir, "documents").select("doc_id", "text"),
                       read_source(spark, source_dir, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, leak: n + leak["end_word"] - leak["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
