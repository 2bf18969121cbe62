"""The corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, source string"


def test_documents_without_an_id_and_repeated_ones_pass_once(spark, scratch):
    # Documents and a benchmark item made up for the test.
    item = prose(40, 900)
    texts = [prose(60, 800 + i) for i in range(8)]
    rows = [(1, texts[0], "a")] * 3 + [(i, texts[i], "a") for i in range(2, 6)]
    rows += [(None, texts[6], "a"), (None, texts[7], "a"), (None, f"{prose(30, 901)} {item}", "a")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    sharded = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id for r in sharded), key=lambda i: i or 0) == [None, None, 1, 2, 3, 4, 5]
    assert {(r.doc_id, r.text, r.source) for r in sharded} == set(rows[:-1])


def test_mixing_takes_each_row_by_itself(spark):
    same = (None, prose(20, 910), "a")
    docs = spark.createDataFrame([same, same, (7, prose(20, 911), "a"), (7, prose(20, 912), "a")], SCHEMA)
    assert sorted(corpus_pipeline.mix(spark, docs, "").collect(), key=str) == sorted(docs.collect(), key=str)


def test_columns_with_names_used_inside_stay(spark):
    rows = [(i, prose(20, 920 + i), "a", "mine", i, "theirs") for i in range(3)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, row string, _copy int, shard string")
    assert sorted(corpus_pipeline.mix(spark, docs, "").collect()) == sorted(docs.collect())
    sharded = corpus_pipeline.shard(spark, docs, "")
    assert sharded.columns == [*docs.columns[:-1], "size", "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in sharded.collect()) == [r[:5] for r in rows]
