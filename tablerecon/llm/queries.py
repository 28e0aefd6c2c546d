"""Ready-made jobs over the corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm import copies, infill, language, mixing, near, nearest, packing, secrets, simhash, substrings, warc
from tablerecon.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and score of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where("not held_out"))
    return language.predict(docs, model, ["doc_id", "held_out"])


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by rule and all positions."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train_on_corpus(docs))
    by_rule = F.filter("spans", lambda s: s["kind"] != "markov")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secrets.RULES), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur elsewhere too."""
    kept = substrings.without_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    docs = _table(spark, data_dir, "documents")
    return copies.copy_groups(docs.withColumn("text_sha256", F.sha2(copies.folded("text"), 256)), carry=["text_sha256"])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list their records."""
    path = new_run_dir(spark, "warc-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.pages_of(warc.read_archives(spark, path))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of four words."""
    return near.near_groups(_table(spark, data_dir, "documents"), words=4, similarity=0.8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one vector in fifty, the five others with the highest inner products."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle samples of all documents, with digests of each sample and of the text rebuilt from it."""
    samples = infill.infill(_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text, 256)
    return samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(infill.restored("output", "form")).alias("restored_sha256"),
    )


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over runs of three words differ in at most three bits."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), words=3)
