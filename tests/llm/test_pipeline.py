"""The corpus pipeline on tables with NULLs and repeated rows."""

import corpus_pipeline


def test_stages_work_on_what_the_one_before_kept(spark, odd_dir, tmp_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        assert docs.columns == columns
        if name != "source mix":
            assert 0 < docs.count() <= before
            before = docs.count()
        if name == "near duplicates":
            assert docs.select("doc_id").distinct().count() == before
    packed = corpus_pipeline.packed(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents(spark, odd_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
        assert stage(spark, docs, odd_dir).count() == 0


def test_sequences_follow_the_stored_order(spark, prose, tmp_dir):
    """Later files are larger here, and Spark reads large files first."""
    rows = [(n, prose(20 + 10 * n, n), "web") for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_dir}/docs")
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_dir}/docs"), "").collect()
    tasks = [task for _, task in sorted({(p.doc_id, p.sequence_id >> 33) for p in pieces})]
    assert len(tasks) == 80 and tasks == sorted(tasks) and len(set(tasks)) > 1


def test_no_row_or_column_is_lost(spark, prose):
    """Rows without an id, different texts under one id, and columns named like those of the plan."""
    rows = [(None, prose(50, 1)), (None, prose(50, 2)), (7, prose(50, 3)), (7, prose(50, 4)), (7, prose(50, 4)), (9, prose(50, 4) + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "'web' AS source", "1 AS size", "2 AS positions", "3 AS kept_key", "4 AS _order", "5 AS document")
    single = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == sorted(prose(50, n) for n in (1, 2, 3, 4))
    mixed = corpus_pipeline.mixed_sources(spark, single, "")
    assert mixed.columns == docs.columns
    assert {(r.text, r.size, r.positions, r.kept_key) for r in mixed.collect()} == {(prose(50, n), 1, 2, 3) for n in (1, 2, 3, 4)}
