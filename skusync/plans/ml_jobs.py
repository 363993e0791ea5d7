"""Jobs that learn from past sync responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skusync.operators import extract as ex
from skusync.operators import responses as rs
from skusync.operators.risk import item_features, train_and_score, validation_labels
from skusync.sources.tables import read_table


def predict_validation_failure(spark: SparkSession, root: str,
                               train_runs: tuple[int, int] = (1, 30)) -> DataFrame:
    """Probability that the catalog service rejects each ERP item, from a model of past runs."""
    item = ex.trim_strings(read_table(spark, root, "erp_item"))
    feats = item_features(item, read_table(spark, root, "product_info"),
                          read_table(spark, root, "product_line"))
    labels = validation_labels(rs.parse_responses(read_table(spark, root, "pim_responses")))
    return train_and_score(feats, labels, train_runs)
