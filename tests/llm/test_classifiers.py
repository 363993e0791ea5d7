import numpy as np
from pyspark.sql import functions as F

from skusync.llm import jobs
from skusync.llm.language import LanguageFilters, fit_language_filters, grams, identify_languages
from skusync.llm.quality import QuadraticDiscriminant, quality_scores
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_discriminant_scores_are_density_ratios():
    rng = np.random.default_rng(0)
    classes = [rng.normal(0, 1, (500, 2)), rng.normal(1, 2, (1500, 2))]
    model = QuadraticDiscriminant.from_moments(
        np.array([500.0, 1500.0]), np.array([c.sum(axis=0) for c in classes]), np.array([c.T @ c for c in classes]), shrinkage=0)
    at = rng.normal(0, 2, (50, 2))
    density = []
    for c in classes:
        spread, away = np.cov(c.T, bias=True) + 1e-3 * np.eye(2), at - c.mean(axis=0)
        density.append(len(c) * np.exp(-0.5 * np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away)) / np.sqrt(np.linalg.det(spread)))
    np.testing.assert_allclose(model.scores(at), density[1] / (density[0] + density[1]), rtol=1e-9)


def test_quality_of_held_out_documents(spark, tiny):
    folder = tiny.replace("sf0.001", "sf0.01")
    rows = (jobs.scored_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .agg(F.avg((F.col("quality") == F.col("predicted")).cast("double")).alias("right"), F.count("*").alias("n")).first())
    assert rows["n"] > 50 and rows["right"] > 0.95


def test_quality_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, prose(1)])
    labels = spark.createDataFrame([(15, 1), (4, None), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.where("false"), spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")):
        scores = [r.score for r in quality_scores(docs, known).collect()]
        assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert quality_scores(documents(spark, []), labels).count() == 0


def test_grams():
    raw = [b"ab, cd", b"", b"x", b"  hello"]
    keys, counts = grams(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert [int(k).to_bytes(5) for k in keys] == [b" ab c", b"ab cd", b"b cd ", b" hell", b"hello", b"ello "]
    assert counts.tolist() == [3, 0, 0, 3]


def test_filters_name_every_language_of_a_gram():
    rng = np.random.default_rng(1)
    keys, owners = rng.integers(0, 2**40, 70_000).astype(np.uint64), np.repeat(np.arange(70), 1000)
    filters = LanguageFilters.build([f"l{i}" for i in range(70)], keys, owners)
    hits = filters.hits(keys, np.full(70, 1000))
    assert np.allclose(np.diag(hits), 1000)
    assert hits[~np.eye(70, dtype=bool)].mean() < 10


def test_languages_of_held_out_documents(spark, tiny):
    folder = tiny.replace("sf0.001", "sf0.01")
    found = jobs.identified_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null and text is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    known = spark.createDataFrame([("en", prose(1)), ("fr", "été où ça même là " * 9), (None, "x"), ("de", None)], "lang string, text string")
    docs = documents(spark, [*ODD_TEXTS, "123 !", "ça même là", prose(2)])
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_filters(known)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 10, 15)] == ["und"] * 6
    assert (found[16].lang_pred, found[17].lang_pred) == ("fr", "en")
    assert all(0 <= r.score <= 1 for r in found.values()) and found[9].lang_pred in ("en", "fr")
    nothing = fit_language_filters(known.where("false"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(documents(spark, []), nothing).count() == 0
