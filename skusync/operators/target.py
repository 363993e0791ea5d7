"""The values that the catalog service holds: one row per identifier and field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skusync.operators import documents as docs
from skusync.spec import ASSOCIATION_SOURCES, KEY, PRODUCT_ATTRIBUTES

FIELDS = ["data", "unit", "currency", "products"]
SCHEMA = "identifier string, field string, data string, unit string, currency string, products array<string>"


def sent_fields(rows: DataFrame, attributes=PRODUCT_ATTRIBUTES, base_url: str = docs.DEFAULT_STORE_URL) -> DataFrame:
    """Every field that the documents of ``rows`` send: identifier, field and its value.

    Attributes are sent when present; ``enabled`` and the association lists always are. Where an
    item's documents disagree, the greatest value wins, so their order makes no difference.
    """
    lists = docs.association_documents(rows)
    text, products = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    parts = [
        docs.attribute_values(rows, attributes, base_url).select(
            "identifier", F.col("attribute").alias("field"), "data", "unit", "currency", products.alias("products")),
        rows.select(F.col(KEY).alias("identifier"), F.lit("enabled").alias("field"),
                    F.initcap(docs.enabled_column().cast("string")).alias("data"), text.alias("unit"),
                    text.alias("currency"), products.alias("products")),
        lists.select("identifier", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("field"), text.alias("data"), text.alias("unit"), text.alias("currency"),
                     F.col(kind).alias("products")) for kind in ASSOCIATION_SOURCES]))),
    ]
    sent = parts[0].unionByName(parts[1]).unionByName(parts[2])
    best = F.max(F.struct("data", "products", "unit", "currency"))
    return sent.groupBy("identifier", "field").agg(best.alias("_v")).select(
        "identifier", "field", *[F.col(f"_v.{c}").alias(c) for c in FIELDS])


def apply_upserts(target: DataFrame, sent: DataFrame) -> DataFrame:
    """Create unknown items and patch known ones: a sent field replaces the held one whole."""
    columns = ["identifier", "field", *FIELDS]
    kept = target.join(sent.select("identifier", "field"), ["identifier", "field"], "left_anti")
    return kept.select(columns).unionByName(sent.select(columns))


def new_values(target: DataFrame, sent: DataFrame) -> DataFrame:
    """The sent fields that the target doesn't hold with just these values."""
    held = target.select([F.col(c).alias(f"held_{c}") for c in ("identifier", "field", *FIELDS)])
    same = F.lit(True)
    for column in ("identifier", "field", *FIELDS):
        same &= F.col(column).eqNullSafe(F.col(f"held_{column}"))
    return sent.join(held, same, "left_anti")


def _present(values: DataFrame) -> DataFrame:
    """Fields that hold something; an empty list is none."""
    products = F.when(F.size("products") > 0, F.col("products"))
    return values.withColumn("products", products).where("data IS NOT NULL OR products IS NOT NULL")


def drift(target: DataFrame, expected: DataFrame, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
    """Differences between what the service holds and what the catalog would send.

    Fields that documents can't carry, or that the service doesn't know at all, are left out.
    """
    fields = ["enabled", *ASSOCIATION_SOURCES, *[a.name for a in attributes]]
    target = target.where(F.col("field").isin(fields))
    expected = expected.join(target.select("field").distinct(), "field", "left_semi")

    def side(values: DataFrame, name: str) -> DataFrame:
        return _present(values).select("identifier", "field", F.struct(*FIELDS).alias(name))

    both = side(target, "held").join(side(expected, "expected"), ["identifier", "field"], "full")
    sides = both.groupBy("identifier").agg(F.max(F.col("held").isNotNull()).alias("_in_target"),
                                           F.max(F.col("expected").isNotNull()).alias("_in_catalog"))
    outcome = (F.when(F.col("held").isNull(), "missing").when(F.col("expected").isNull(), "stale")
               .when(F.col("held") != F.col("expected"), "different"))
    # Struct comparison treats nulls inside as equal values.
    differing = both.join(sides.where("_in_target AND _in_catalog").select("identifier"), "identifier", "left_semi").select(
        "identifier", "field", outcome.alias("outcome"), *_values("held"), *_values("expected")).where("outcome IS NOT NULL")
    one_sided = sides.where("NOT (_in_target AND _in_catalog)").select(
        "identifier", F.when(F.col("_in_target"), "not_in_catalog").otherwise("not_in_target").alias("outcome"))
    return differing.unionByName(one_sided, allowMissingColumns=True)


def _values(side: str) -> list[Column]:
    return [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("data", "products")]
