"""From raw documents to shuffled training shards.

Quality rules, near-duplicate removal, benchmark decontamination, mixing and
sharding follow each other; each stage's result is written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm import exact_shards, ngram_join, pfair_mixing, quality_ratio, template_leaks
from shiftcast.sources import tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null, empty and very short texts do. Repeated rows are judged alike."""
    return quality_ratio.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def _row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a hash of the whole row, and the name of that column, which is new to the table.

    Ids may repeat or be null, so stages decide about rows, not ids. Exact repeats share a key.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    # Hashes skip nulls, so these are hashed as flags.
    return docs.withColumn(name, F.xxhash64(*[x for c in docs.columns for x in (F.col(c).isNull(), F.col(c))])), name


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep one row: that with the smallest id.

    A null id comes after all others; exact repeats of a row are dropped. Documents with null
    or empty texts are no copies of each other.
    """
    keyed, key = _row_keys(docs)
    if not keyed.groupBy(key).count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates([key])
    groups = ngram_join.near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    kept = (groups.join(ids, F.col("doc_id") == F.col("row")).groupBy("component_id").agg(first)
            .select(F.col("first.row").alias(key)))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item, whatever their ids; null and empty texts stay."""
    keyed, key = _row_keys(docs)
    leaks = template_leaks.benchmark_leaks(keyed.select(F.col(key).alias("doc_id"), "text"),
                                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store all rows in the order of the mixture; a null source is a source of its own."""
    return pfair_mixing.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's shard and slot. In a shard, slots follow the mixture of sources.

    Exact repeats of a row share both, whatever other ids repeat or are null.
    """
    keyed, key = _row_keys(docs)
    rows = keyed.select("doc_id", "source", key).dropDuplicates([key])
    order = pfair_mixing.placed(rows, pfair_mixing.mixing_plan(rows)).select(
        F.col(key).alias("doc_id"), F.col("mix_place.slot").cast("long").alias("mix_slot"))
    dealt = exact_shards.shuffled_shards(order).drop("slot")
    places = exact_shards.slots_in_order(dealt, "mix_slot").select(F.col("doc_id").alias(key), "shard", "slot")
    return keyed.drop("shard", "slot").join(places, key).select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_copy), ("decontamination", drop_leaks),
          ("mixing", mix_sources), ("sharding", shard)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        written = tables.scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
