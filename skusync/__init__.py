"""skusync: a Spark-native engine for synchronising a product catalog.

It extracts an ERP item master and a product-content store into one catalog,
detects what changed since the previous snapshot, shapes the changed rows into
nested product and association documents, delivers them in batches to a
catalog service, and reconciles the answers into error reports and alerts.
Every step is a DataFrame operator, so the work is planned by Catalyst and
spread over the cluster.
"""

__all__ = ["session", "spec"]
