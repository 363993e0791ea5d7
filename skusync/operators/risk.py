"""Predicting which items the catalog service will reject, before sending them.

Labels come from past product responses: an identifier is positive when
any of its product records failed validation (status 422). Features are
computed from the item's own source rows with built-in expressions, one row
per item after a grouped aggregate, and a logistic regression from Spark ML
is trained on the labelled items. Scoring is a distributed ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.session import ensure_checkpoint_dir, run_folder
from skusync.spec import KEY

# Shapes a GTIN may take: 8, 12, 13 or 14 digits.
GTIN_PATTERN = r"^([0-9]{8}|[0-9]{12,14})$"

FEATURES = [
    "title70_over", "title70_len", "gtin_missing", "gtin_bad", "price_negative",
    "price_missing", "n_accessory", "n_dangling", "has_content", "line_unknown",
    "line_has_space", "code_lower", "code_refurb", "desc_len",
]


def item_features(item: DataFrame, info: DataFrame, known_lines: DataFrame) -> DataFrame:
    """One row of numeric features per ERP item."""
    keys = item.select(F.col(KEY).alias("_k")).distinct()
    edges = (info.where(F.col(KEY).isNotNull() & F.col("Accessories").isNotNull())
             .select(KEY, F.explode(F.split(F.translate("Accessories", "|", ","), ",", -1))
                     .alias("target")))
    dangling = (edges.join(keys, edges["target"] == keys["_k"], "left_anti")
                .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_dangling")))
    content = info.groupBy(KEY).agg(
        F.max(F.length("Title70")).alias("title70_len"),
        F.max(F.coalesce(F.size(F.split("Accessories", "[|,]")), F.lit(0))).alias("n_accessory"),
        F.max(F.length("Description")).alias("desc_len"),
        F.lit(1).alias("has_content"))
    lines = known_lines.select(F.col("ProductLine").alias("_line")).distinct()
    base = item.join(lines, item["ProductLine"] == lines["_line"], "left")
    feats = (base.join(content, KEY, "left").join(dangling, KEY, "left")
             .select(
                 KEY,
                 (F.coalesce(F.col("title70_len"), F.lit(0)) > 70).cast("double").alias("title70_over"),
                 F.coalesce(F.col("title70_len"), F.lit(0)).cast("double").alias("title70_len"),
                 F.col("UDF_GTIN14").isNull().cast("double").alias("gtin_missing"),
                 (F.col("UDF_GTIN14").isNotNull() & ~F.col("UDF_GTIN14").rlike(GTIN_PATTERN))
                 .cast("double").alias("gtin_bad"),
                 (F.col("StandardUnitPrice") < 0).cast("double").alias("price_negative"),
                 F.col("StandardUnitPrice").isNull().cast("double").alias("price_missing"),
                 F.coalesce(F.col("n_accessory"), F.lit(0)).cast("double").alias("n_accessory"),
                 F.coalesce(F.col("n_dangling"), F.lit(0)).cast("double").alias("n_dangling"),
                 F.coalesce(F.col("has_content"), F.lit(0)).cast("double").alias("has_content"),
                 F.col("_line").isNull().cast("double").alias("line_unknown"),
                 F.col("ProductLine").contains(" ").cast("double").alias("line_has_space"),
                 (F.col(KEY) != F.upper(KEY)).cast("double").alias("code_lower"),
                 F.col(KEY).endswith("-R").cast("double").alias("code_refurb"),
                 F.log1p(F.coalesce(F.col("desc_len"), F.lit(0))).alias("desc_len")))
    return feats.na.fill(0.0, FEATURES)


def validation_labels(parsed: DataFrame, reject_status: int = 422) -> DataFrame:
    """Per identifier with a known-status product record: label and first run seen."""
    known = parsed.where((F.col("phase") == "products") & F.col("status_code").isNotNull()
                         & F.col("identifier").isNotNull())
    return known.groupBy("identifier").agg(
        F.max((F.col("status_code") == reject_status).cast("double")).alias("label"),
        F.min_by("run_id", F.struct("run_id", "response_id")).alias("first_run"))


def train_and_score(features: DataFrame, labels: DataFrame,
                    train_runs: tuple[int, int]) -> DataFrame:
    """Fit on items first seen in ``train_runs`` (inclusive); score every item."""
    lo, hi = train_runs
    # Computed once, for both the fit and the scoring pass.
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint(eager=True)
    train = (features.join(labels, features[KEY] == labels["identifier"])
             .where(F.col("first_run").between(lo, hi)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-5,
                           regParam=0.01, elasticNetParam=0.0, standardization=False),
    ])
    *preparation, fitted = pipeline.fit(train).stages
    # A fitted model holds its training summary, and so the session, which can't be sent to
    # executors once any query has used an observation. The stored model is the model alone.
    path = f"{run_folder(features.sparkSession, 'failure-model')}/model"
    fitted.save(path)
    scored = PipelineModel([*preparation, LogisticRegressionModel.load(path)]).transform(features)
    return scored.select(KEY, vector_to_array("probability")[1].alias("p_fail"))
