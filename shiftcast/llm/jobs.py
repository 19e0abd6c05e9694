"""Named jobs over text corpora: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm import (exact_shards, language_id, license_blocks, line_join, ngram_join, pfair_mixing, quality_ratio,
                           run_index, template_leaks, token_alignment, web_archives, word_bpe)
from shiftcast.sources import tables


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document comes in a mixture of all sources: its block's slot, release and deadline."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return (pfair_mixing.placed(docs, pfair_mixing.mixing_plan(docs))
            .select("doc_id", "source", "mix_place.slot", "mix_place.block", "mix_place.release", "mix_place.deadline"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    return template_leaks.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts differ by one at most.

    ``size`` is the UTF-8 length of the text plus 8; a null text has no bytes.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return exact_shards.shuffled_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape figures, language-model-free quality score and verdict for every document."""
    return quality_ratio.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to cut from each document so that no passage of 100 bytes stands twice in the corpus."""
    return run_index.repeated_passages(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that are nearly the same as an earlier line of the corpus."""
    return line_join.repeated_lines(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages, stored in packaged WARC archives and read back: what each record holds or refers to."""
    archives = web_archives.write_archives(_table(spark, data_dir, "pages"), tables.scratch_path(spark, "warc"))
    return web_archives.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_blocks.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that each document's text is in."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"))


def _tokenizer_file(folder: str | None, name: str) -> bytes:
    """A tokenizer's file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens of two tokenizers line up, and how common these links are in the corpus."""
    return token_alignment.alignment_support(
        _table(spark, data_dir, "documents"), _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json").decode(),
        _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids and the text that they decode to, as counts and digests."""
    definition = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json").decode()
    encoded = word_bpe.encode(_table(spark, data_dir, "documents"), definition)
    return word_bpe.decode(encoded, word_bpe.pieces(spark, definition)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
