"""From raw documents to balanced training shards, in five stages.

Each stage gets the documents that the one before it kept, written as Parquet and read again, and
decides on all of them.  All stages but the last return documents with their own columns.  Ids may
be missing or repeated, so decisions are joined to documents by a hash of the whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.decontamination import find_test_items
from atelier.llm.mixing import mix_sources
from atelier.llm.near_duplicates import near_duplicates
from atelier.llm.quality import learn_quality, score_quality
from atelier.llm.sharding import balanced_shards
from atelier.session import stage

GOOD_ENOUGH = 0.3
SHARDS = 24


def _row_key(docs: DataFrame) -> Column:
    """A hash that only rows equal in every column share."""
    return F.xxhash64(*[F.col(c).isNull() for c in docs.columns], *docs.columns)


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids."""
    return docs.withColumn("doc_id", _row_key(docs))


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row keys are not among the ids of ``dropped``."""
    row = _new_name(docs, "row")
    keys = dropped.select(F.col("doc_id").alias(row)).distinct()
    return docs.withColumn(row, _row_key(docs)).join(keys, row, "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, scores as poor."""
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, score_quality(_by_row(docs), model).where(F.col("score") < GOOD_ENOUGH))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles.

    Of a document that comes several times under one id, one row stays.  Documents without an id
    belong to no group and all stay.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_apart", apart).dropDuplicates(["doc_id", "text", "_apart"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_test_items(_by_row(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks, repeats as rows of their own."""
    row, times, copy = (_new_name(docs, name) for name in ("row", "times", "copy"))
    # Equal rows are one row here, taken as often as all of them together.
    copies = mix_sources(_by_row(docs)).groupBy(F.col("doc_id").alias(row)).agg(F.sum("copies").alias(times))
    rows = docs.withColumn(row, _row_key(docs)).dropDuplicates([row])
    every = F.explode(F.sequence(F.lit(1).cast("long"), times))
    return rows.join(copies.where(F.col(times) > 0), row).withColumn(copy, every).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the mixed documents into shards of nearly equal bytes.

    Returns the documents with all their columns and, in place of any of the same name, ``size``
    (bytes), ``shard`` and ``slot``, the place within the shard.
    """
    row = _new_name(docs, "row")
    dealt = balanced_shards(_by_row(docs), SHARDS).select(F.col("doc_id").alias(row), "size", "shard", "slot")
    own = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    # Rows with one key are equal in every column, so each place in a shard can take any of them.
    rows = docs.withColumn(row, _row_key(docs)).dropDuplicates([row]).select(row, *own)
    return dealt.join(rows, row).select(*own, "size", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
