"""DataFrame operators: extraction, change detection, documents, delivery and reports."""
