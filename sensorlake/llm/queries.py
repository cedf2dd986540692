"""Corpus jobs over a folder of tables: each takes the session and the folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    alignment, attribution, decontamination, katz, licenses, merkle, mixing, packing, quality, simhash, sketches,
)


#: Rows that Spark hands to Python at a time.  Its default suits numbers; whole texts take far more memory.
TEXTS_PER_BATCH = 1000


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table of the folder.  Sets how many of its texts go to Python at a time for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    return tokenizer("word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenise(read(spark, tables_dir, "documents"), word_tokenizer())
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked, found = decontamination.with_overlap(docs, read(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id", f"{found}.n_words", f"{found}.n_hit", F.size(f"{found}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{found}.items", ","), 256).alias("items_sha256"),
        (F.col(f"{found}.n_hit") > 0).alias("contaminated"))


def held_out(parts: int) -> Column:
    """True for the documents that no model learns from: one in ``parts``, chosen by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


#: Least quality score of a document worth training on.
GOOD = 0.7


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Model:
    return quality.learn(docs.where(~held_out(4)), read(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, and whether it is good enough to train on."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_score(docs, quality_model(spark, docs, tables_dir)).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each line of each document costs in tokens."""
    return attribution.section_tokens(read(spark, tables_dir, "documents"), word_tokenizer())


def neighbour_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to a half-changed version and to the next document."""
    return sketches.neighbour_fingerprints(read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence text that each document is, and the licences that its lines name."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of each document, learnt from all but the held-out ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (~held_out(7)).alias("train"))
    return katz.scores(docs).select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle tree of all documents, by language, with a digest of each proof.

    One document in seven is then checked with one character more than it had: its proof no longer leads to the root.
    """
    docs = read(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))

    def leaf(n_chars: Column) -> Column:
        return merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), leaf(changed).alias("checked"))
    folded = merkle.with_proofs(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.fold(F.col("checked"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit together in each document."""
    return alignment.align(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["length"])
    return mixing.mix(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
