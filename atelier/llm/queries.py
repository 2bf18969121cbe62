"""The corpus operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.decontamination import find_test_items
from atelier.llm.fingerprints import fingerprint_neighbours
from atelier.llm.html import extract_main_text
from atelier.llm.language import identify_languages, learn_languages
from atelier.llm.line_dedup import drop_repeated_lines
from atelier.llm.mixing import mix_sources
from atelier.llm.near_duplicates import near_duplicates
from atelier.llm.quality import learn_quality, score_quality
from atelier.llm.quality_rules import apply_rules, measure_texts, order_rules
from atelier.llm.repeated_passages import drop_repeated_passages
from atelier.llm.sharding import balanced_shards
from atelier.llm.token_alignment import align_tokenizers, link_strengths
from atelier.session import stage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int):
    """A fixed, even split of documents by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be of good quality; a fifth is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _remainder(5) == 0
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited form and to the next document."""
    return fingerprint_neighbours(_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    found = drop_repeated_passages(_table(spark, data_dir, "documents"), length=400)
    # A passage may end inside a character; what is left of one is shown as U+FFFD.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that sources weigh 5, 2, 1, repeating."""
    return mix_sources(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a third is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(3) == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items they hold."""
    return find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes that keep equal texts together."""
    return balanced_shards(_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual these links are.

    The tokenizers' files are in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                               f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = stage(
        aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                       digest.alias("groups_sha256"), "pairs", "times"),
        "aligned_documents",
    )
    return stored.join(link_strengths(stored), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it passes all quality rules."""
    docs = _table(spark, data_dir, "documents")
    judged = apply_rules(measure_texts(docs), order_rules(docs))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule",
    )
