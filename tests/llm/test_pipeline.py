"""The corpus pipeline: columns between stages, and what each stage decides."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 500


def test_whole_run_encodes_documents(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "offsets"]
    got = rows.selectExpr("octet_length(text) = coalesce(try_element_at(offsets, -1), 0) as whole", "size(ids) = size(offsets) as even")
    assert {tuple(r) for r in got.collect()} == {(True, True)}


def test_odd_rows_pass_every_stage(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "word " * 3000, None, None, 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for table in (rows, []):
        base = str(tmp_path / f"rows{len(table)}")
        spark.createDataFrame(table, schema).write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
        docs = spark.read.parquet(f"{base}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[1:]:
            docs = stage(spark, docs, base)
        docs.collect()
        assert corpus_pipeline.run(spark, base).count() == 0
