"""Scalar functions used by the document builder and the reports.

Each function takes Spark SQL expression text and returns expression text,
so a projection of dozens of attributes is handed to Spark as one
expression (``F.expr``) instead of thousands of small ``Column`` calls. The
result is ordinary built-in SQL: it runs in whole-stage generated code with
no Python on the executors. ``col`` turns any of them into a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MISSING_TEXT", "ident", "text_literal", "col", "is_missing", "blank_to_null",
    "decimal_text", "to_text", "enabled_flag", "yes_no", "yes_no_text", "product_link",
    "top_category", "normalize_delimiters", "sku_list", "alert_title", "plain_value",
    "price_value", "metric_value", "not_2xx", "map_members_json",
]

# Text values that mean "no value" besides SQL NULL.
MISSING_TEXT = ("", "nan")


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(sql: str) -> Column:
    """A ``Column`` from expression text built by this module."""
    return F.expr(sql)


_MISSING = ", ".join(text_literal(v) for v in MISSING_TEXT)


def is_missing(x: str) -> str:
    """True for null, '' and 'nan'. Whitespace and zero are values."""
    return f"({x} IS NULL OR CAST({x} AS STRING) IN ({_MISSING}))"


def blank_to_null(x: str) -> str:
    """The text of ``x``, or null where it is missing."""
    return f"(CASE WHEN CAST({x} AS STRING) NOT IN ({_MISSING}) THEN CAST({x} AS STRING) END)"


def decimal_text(x: str) -> str:
    """A decimal as text without trailing zeros but with one fractional digit.

    12.50 gives '12.5', 100.00 gives '100.0', 0.05 stays '0.05'.
    """
    return f"regexp_replace(CAST({x} AS STRING), {text_literal(r'(\.\d+?)0+$')}, '$1')"


def to_text(x: str, type_name: str) -> str:
    """Render a value as document text by its declared type name."""
    if type_name.startswith("decimal"):
        return decimal_text(x)
    if type_name == "date":
        return f"date_format({x}, 'yyyy-MM-dd')"
    if type_name.startswith("timestamp"):
        return f"date_format({x}, 'yyyy-MM-dd HH:mm:ss')"
    if type_name == "boolean":
        return f"(CASE WHEN {x} THEN 'True' WHEN NOT {x} THEN 'False' END)"
    if type_name == "string":
        return x
    return f"CAST({x} AS STRING)"


def enabled_flag(inactive: str) -> str:
    """An item is enabled unless its inactive flag is exactly 'Y'."""
    return f"(NOT ({inactive} <=> 'Y'))"


def yes_no(x: str) -> str:
    """'Y' is true, 'N' is false, anything else (including 'y') is null."""
    return f"(CASE WHEN {x} = 'Y' THEN true WHEN {x} = 'N' THEN false END)"


def yes_no_text(x: str) -> str:
    """A Y/N flag as the document text 'True' / 'False', else null."""
    return f"(CASE WHEN {x} = 'Y' THEN 'True' WHEN {x} = 'N' THEN 'False' END)"


def product_link(url: str, is_new_style: str, key: str, base_url: str,
                 suffix: str = "?ref=gbase") -> str:
    """Shopping-feed link of an item.

    Price-list pages of new-style product lines link to the store's item page
    (the item query and the tracking suffix each start with '?'); any other
    non-empty URL gets a scheme and the tracking suffix; otherwise ''.
    """
    return (f"(CASE WHEN contains({url}, 'pricelist') AND coalesce({is_new_style}, false) "
            f"THEN concat({text_literal(base_url + '?item=')}, {key}, {text_literal(suffix)}) "
            f"WHEN {url} IS NOT NULL AND {url} <> '' "
            f"THEN concat('http://', {url}, {text_literal(suffix)}) ELSE '' END)")


def top_category(path: str) -> str:
    """The category path up to its first ' >' (the whole path when there is none)."""
    return f"substring_index({path}, ' >', 1)"


def normalize_delimiters(x: str) -> str:
    """SKU lists use '|' or ','; make every separator a comma."""
    return f"translate({x}, '|', ',')"


def sku_list(x: str) -> str:
    """Split a SKU list into an array; missing gives [].

    Elements keep their spaces and order, and empty elements stay:
    'A|B, C|' gives ['A', 'B', ' C', ''].
    """
    return (f"(CASE WHEN {is_missing(x)} THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split({normalize_delimiters(x)}, ',', -1) END)")


def alert_title(prefix: str, run_date: str, n: str | None = None) -> str:
    """Prefix then the run date as yy/MM/dd; optionally '(n)' with no space."""
    title = f"concat({prefix}, date_format({run_date}, 'yy/MM/dd'))"
    if n is not None:
        title = f"concat({title}, '(', CAST({n} AS STRING), ')')"
    return title


def not_2xx(status: str) -> str:
    """A failed response: a status below 200 or above 299. Null is not a failure."""
    return f"({status} < 200 OR {status} > 299)"


_NULL_TEXT = "CAST(NULL AS STRING)"


def _envelope(data: str, text: str) -> str:
    return (f"(CASE WHEN {text} IS NOT NULL THEN array(named_struct('data', {data}, "
            f"'locale', {_NULL_TEXT}, 'scope', {_NULL_TEXT})) END)")


def plain_value(text: str) -> str:
    """[{data: text, locale: null, scope: null}], or null when text is null."""
    return _envelope(text, text)


def price_value(text: str, currency: str = "USD") -> str:
    """[{data: [{amount, currency}], locale: null, scope: null}], or null."""
    data = f"array(named_struct('amount', {text}, 'currency', {text_literal(currency)}))"
    return _envelope(data, text)


def metric_value(text: str, unit: str) -> str:
    """[{data: {amount, unit}, locale: null, scope: null}], or null."""
    data = f"named_struct('amount', {text}, 'unit', {text_literal(unit)})"
    return _envelope(data, text)


def map_members_json(entries: list[tuple[str, str]]) -> str:
    """JSON members ``"name":value`` of the non-null entries, without braces.

    The values must share one type. Null fields inside a value are kept, so
    ``locale`` and ``scope`` stay explicit nulls, while absent entries are
    filtered out of the map before it is written.
    """
    if not entries:
        return _NULL_TEXT
    pairs = ", ".join(f"{text_literal(name)}, {value}" for name, value in entries)
    text = (f"to_json(map_filter(map({pairs}), (k, v) -> v IS NOT NULL), "
            f"map('ignoreNullFields', 'false'))")
    return f"nullif(substring({text}, 2, length({text}) - 2), '')"
