"""Shaping catalog rows into the documents the catalog service accepts.

Everything here is a projection: one ``select`` per document, no shuffle.
A product document is ``{identifier, enabled, values}`` where ``values``
holds only present attributes, each wrapped in an envelope whose ``locale``
and ``scope`` are explicit nulls. Two null rules in one JSON text are met by
serialising three typed maps (plain, price, metric) with nulls kept, after
filtering absent attributes out of each map, and joining their members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skusync.functions import scalars as S
from skusync.spec import (
    ASSOCIATION_SOURCES, KEY, LINK, METRIC, PLAIN, PRICE, PRODUCT_ATTRIBUTES, YES_NO,
    Attribute, validate_attributes,
)

DEFAULT_STORE_URL = "https://shop.example.com/products.htm"


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Apply many renames at once, ignoring names that are absent.

    One ``select`` of aliases: renames never chain, so ``{a: b, b: c}`` gives
    columns ``b`` and ``c``, not two ``c``.
    """
    return df.selectExpr(*[f"{S.ident(c)} AS {S.ident(mapping.get(c, c))}" for c in df.columns])


def copy_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add copies of columns under new names ({new: source})."""
    return df.selectExpr("*", *[f"{S.ident(src)} AS {S.ident(new)}"
                                for new, src in mapping.items()])


def attribute_text(types: dict[str, str], attr: Attribute, base_url: str = DEFAULT_STORE_URL,
                   key: str = KEY) -> str:
    """SQL text of what an attribute sends, or null when it is absent.

    Missing means null, '' or 'nan'; spaces and zero are values. Decimals and
    dates are rendered by their declared type.
    """
    src = S.ident(attr.source)
    if attr.kind == YES_NO:
        return S.yes_no_text(src)
    if attr.kind == LINK:
        link = S.product_link(src, S.ident("IsNewStyle"), S.ident(key), base_url)
        return S.blank_to_null(link)
    type_name = types[attr.source]
    text = S.to_text(src, type_name)
    return S.blank_to_null(text) if type_name == "string" else text


def attribute_texts(df: DataFrame, attributes=PRODUCT_ATTRIBUTES,
                    base_url: str = DEFAULT_STORE_URL) -> dict[str, str]:
    validate_attributes(attributes, df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return {a.name: attribute_text(types, a, base_url) for a in attributes}


def _envelope(attr: Attribute, text: str) -> str:
    if attr.kind == PRICE:
        return S.price_value(text, attr.currency or "USD")
    if attr.kind == METRIC:
        return S.metric_value(text, attr.unit or "INCH")
    return S.plain_value(text)


def values_json_sql(df: DataFrame, attributes=PRODUCT_ATTRIBUTES,
                    base_url: str = DEFAULT_STORE_URL) -> str:
    """SQL text of the ``values`` object of a product document, as JSON text."""
    texts = attribute_texts(df, attributes, base_url)
    groups: dict[str, list[tuple[str, str]]] = {PLAIN: [], PRICE: [], METRIC: []}
    for a in attributes:
        kind = a.kind if a.kind in (PRICE, METRIC) else PLAIN
        groups[kind].append((a.name, _envelope(a, texts[a.name])))
    parts = [S.map_members_json(groups[k]) for k in (PLAIN, PRICE, METRIC)]
    return f"concat('{{', concat_ws(',', {', '.join(parts)}), '}}')"


def values_json(df: DataFrame, attributes=PRODUCT_ATTRIBUTES,
                base_url: str = DEFAULT_STORE_URL) -> Column:
    """The ``values`` object of a product document as JSON text."""
    return F.expr(values_json_sql(df, attributes, base_url))


def enabled_column(inactive: str = "InactiveItem") -> Column:
    """false exactly when the inactive flag is 'Y'."""
    return F.expr(S.enabled_flag(S.ident(inactive)))


def product_documents(rows: DataFrame, attributes=PRODUCT_ATTRIBUTES,
                      base_url: str = DEFAULT_STORE_URL, key: str = KEY) -> DataFrame:
    """(identifier, enabled, values_json) for each catalog row."""
    return rows.select(
        F.col(key).alias("identifier"),
        enabled_column().alias("enabled"),
        values_json(rows, attributes, base_url).alias("values_json"))


#: What is sent for items that have left the catalog.
ON_DELETE = ("skip", "disable", "resend")


def removed_documents(changes: DataFrame, snapshot: DataFrame, choice: str,
                      attributes=PRODUCT_ATTRIBUTES, base_url: str = DEFAULT_STORE_URL) -> DataFrame:
    """Product documents for deleted items: none, one that disables the item, or its old values."""
    if choice not in ON_DELETE:
        raise ValueError(f"on_delete must be one of {', '.join(ON_DELETE)}")
    deleted = changes.where("change_type = 'delete'").select(KEY)
    if choice == "resend":
        return product_documents(snapshot.join(deleted, KEY, "left_semi").distinct(), attributes, base_url)
    disabled = deleted.select(F.col(KEY).alias("identifier"), F.lit(False).alias("enabled"), F.lit("{}").alias("values_json"))
    return disabled if choice == "disable" else disabled.limit(0)


def document_text(identifier: str = "identifier", enabled: str = "enabled",
                  values: str = "values_json") -> Column:
    """The whole product document ``{identifier, enabled, values}`` as JSON text."""
    head = (f"to_json(named_struct('identifier', {S.ident(identifier)}, "
            f"'enabled', {S.ident(enabled)}), map('ignoreNullFields', 'false'))")
    return F.expr(f"concat(substring({head}, 1, length({head}) - 1), "
                  f"',\"values\":', {S.ident(values)}, '}}')")


def association_columns() -> list[Column]:
    """The SKU arrays related, accessory and mainUnit of a catalog row."""
    return [F.expr(S.sku_list(S.ident(src))).alias(kind) for kind, src in ASSOCIATION_SOURCES.items()]


def association_documents(rows: DataFrame, key: str = KEY) -> DataFrame:
    """(identifier, related, accessory, mainUnit) SKU arrays for each catalog row."""
    return rows.select(F.col(key).alias("identifier"), *association_columns())


def association_text(docs: DataFrame) -> Column:
    """The association document ``{identifier, associations}`` as JSON text."""
    assoc = ", ".join(f"'{k}', named_struct('products', {S.ident(k)})"
                      for k in ASSOCIATION_SOURCES)
    return F.expr(f"to_json(named_struct('identifier', identifier, "
                  f"'associations', named_struct({assoc})))")


def attribute_values(rows: DataFrame, attributes=PRODUCT_ATTRIBUTES,
                     base_url: str = DEFAULT_STORE_URL, key: str = KEY) -> DataFrame:
    """One row per item and present attribute: (identifier, attribute, data, unit, currency)."""
    texts = attribute_texts(rows, attributes, base_url)
    entries = ", ".join(
        f"named_struct('attribute', {S.text_literal(a.name)}, 'data', {texts[a.name]}, "
        f"'unit', {S.text_literal(a.unit if a.kind == METRIC else None)}, "
        f"'currency', {S.text_literal(a.currency if a.kind == PRICE else None)})"
        for a in attributes)
    return rows.select(F.col(key).alias("identifier"), F.expr(
        f"inline(filter(array({entries}), e -> e.data IS NOT NULL))"))


def has_invalid_utf8(df: DataFrame) -> Column:
    """Whether any string of a row is not valid UTF-8; null or false if all are."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return F.expr(" OR ".join(f"NOT is_valid_utf8({S.ident(c)})" for c in strings) or "false")


def invalid_utf8_cells(df: DataFrame, table_name: str, key_column: str) -> DataFrame:
    """(table_name, ItemCode, column_name) for string cells that are not valid UTF-8."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    names = ", ".join(f"CASE WHEN NOT is_valid_utf8({S.ident(c)}) THEN {S.text_literal(c)} END"
                      for c in strings) or "CAST(NULL AS STRING)"
    return df.selectExpr(
        f"{S.text_literal(table_name)} AS table_name",
        f"CAST({S.ident(key_column)} AS STRING) AS ItemCode",
        f"explode(filter(array({names}), c -> c IS NOT NULL)) AS column_name")
