from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_low_quality_goes(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    left = dict(corpus_pipeline.STAGES)["quality"](spark, docs, tiny)
    assert left.columns == docs.columns
    counts = left.join(spark.read.parquet(f"{tiny}/labels.parquet"), "doc_id", "right").groupBy("quality").agg(
        F.avg(F.col("text").isNotNull().cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in counts}
    assert kept[0] < 0.1 and kept[1] > 0.95


def test_low_quality_goes_without_a_doc_id_too(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    both = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    left = dict(corpus_pipeline.STAGES)["quality"](spark, both, tiny).collect()
    named = sorted(r.text or "" for r in left if r.doc_id is not None)
    assert named == sorted(r.text or "" for r in left if r.doc_id is None) and len(named) < docs.count()


def test_each_stage_does_its_part(spark, tiny):
    clean = [prose(i) for i in range(10, 16)]
    near = prose(40, 900)
    texts = [prose(5), *clean, clean[0], f"{clean[1]} {prose(60, 50)}", near, near + " again", *ODD_TEXTS]
    docs, stages = documents(spark, texts), dict(corpus_pipeline.STAGES)
    kept = stages["exact_copies"](spark, docs, tiny)
    assert kept.columns == docs.columns
    assert {*range(9)} - {r.doc_id for r in kept.collect()} == {1}
    assert {9, 10} - {r.doc_id for r in stages["near_copies"](spark, docs, tiny).collect()} == {10}
    cut = {r.doc_id: r.text for r in stages["repeated_passages"](spark, docs, tiny).collect()}
    assert cut[1] == cut[7] == cut[2] == "" and cut[3] == clean[2] and len(cut[8]) < len(texts[8]) / 2
    assert stages["packing"](spark, docs, tiny).select("doc_id").distinct().count() == len(texts)


def test_rows_are_dropped_one_by_one(spark, tiny):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(1, a), (1, a), (None, b), (2, b), (None, c), (None, c), (3, prose(4)), (3, a)]
    docs, stages = spark.createDataFrame(rows, "doc_id long, text string"), dict(corpus_pipeline.STAGES)

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stages[stage](spark, docs, tiny).collect()), key=str)

    once = [(2, b), (None, c), (3, prose(4))]
    assert left("exact_copies") == sorted([*once, (3, a)], key=str)
    assert left("near_copies") == sorted([*once, (1, a)], key=str)


def test_other_columns_stay(spark, tiny):
    docs = documents(spark, [prose(1), prose(2)]).withColumnsRenamed({"key": "_row", "count": "group", "repeats": "_text_key"})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tiny).columns == docs.columns, name


def test_whole_run(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.select("doc_id").distinct().count() < 1000
