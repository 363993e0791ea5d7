"""Schemas of the source tables and the attribute spec of the product documents.

The catalog is 96 flat columns: 49 from the ERP (item, vendor alias and main
warehouse settings) and 47 from the content store, sharing ``ItemCode``. The
outgoing product document names 72 attributes drawn from those columns; the
spec below says where each one comes from and which envelope it is sent in.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "ItemCode"

# Columns of erp_item, in stored order. ItemCondition is the ERP's NEW/USED field.
ERP_ITEM_COLUMNS = [
    "ItemCode", "InactiveItem", "UDF_CATALOG_NO", "UDF_UPC", "UDF_GTIN14",
    "UDF_WEB_DISPLAY_MODEL_NUMBER", "StandardUnitCost", "StandardUnitPrice",
    "SuggestedRetailPrice", "Category4", "UDF_MAP_PRICE", "UDF_VENDOR_PRICE_DATE",
    "ShipWeight", "UDF_COUNTRY_OF_ORIGIN_TEMP", "UDF_ECCN", "UDF_SCHEDULE_B_NUMBER",
    "UDF_PACK_QUANTITY", "ProductLine", "ProductType", "UDF_REPLACEMENT_ITEM",
    "UDF_ON_CLEARANCE", "UDF_DRP_SHP_ONLY", "UDF_SHIPPING_EXCLUSION", "PrimaryVendorNo",
    "UDF_REVIEW_REQUIRED", "UDF_RFQ", "UDF_DISCONTINUED_STATUS", "DateCreated",
    "UDF_LOWEST_PRICE", "UDF_GSA_PRICE", "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE",
    "UDF_GSA_TEMP_PRICE_DATE", "UDF_SPECIALORDER", "UDF_ISAMAZ002", "UDF_ISAMAZ009",
    "UDF_ISEBAY", "UDF_ISNEWEGG", "UDF_ISGLOBAL", "UDF_ISJET", "UDF_ISWALMART",
    "UDF_AMAZON_SKU", "UDF_AMAZON_ASIN", "UDF_AMAZON_VENDOR_DISCOUNT",
    "UDF_AMAZON_VENDOR_PRICE", "UDF_AMAZON_VENDOR_PRICE_DATE", "ItemCondition",
]

# The ERP half of the catalog: item columns with the vendor's alias and the
# main warehouse's order settings, in catalog order.
ERP_CATALOG_COLUMNS = [
    "ItemCode", "InactiveItem", "VendorAliasItemNo", "UDF_CATALOG_NO", "UDF_UPC",
    "UDF_GTIN14", "UDF_WEB_DISPLAY_MODEL_NUMBER", "StandardUnitCost", "StandardUnitPrice",
    "SuggestedRetailPrice", "Category4", "UDF_MAP_PRICE", "UDF_VENDOR_PRICE_DATE",
    "ShipWeight", "UDF_COUNTRY_OF_ORIGIN_TEMP", "UDF_ECCN", "UDF_SCHEDULE_B_NUMBER",
    "UDF_PACK_QUANTITY", "ProductLine", "ProductType", "UDF_REPLACEMENT_ITEM",
    "UDF_ON_CLEARANCE", "UDF_DRP_SHP_ONLY", "UDF_SHIPPING_EXCLUSION", "MinimumOrderQty",
    "PrimaryVendorNo", "ReorderPointQty", "UDF_REVIEW_REQUIRED", "UDF_RFQ",
    "UDF_DISCONTINUED_STATUS", "DateCreated", "UDF_LOWEST_PRICE", "UDF_GSA_PRICE",
    "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE", "UDF_GSA_TEMP_PRICE_DATE",
    "UDF_SPECIALORDER", "UDF_ISAMAZ002", "UDF_ISAMAZ009", "UDF_ISEBAY", "UDF_ISNEWEGG",
    "UDF_ISGLOBAL", "UDF_ISJET", "UDF_ISWALMART", "UDF_AMAZON_SKU", "UDF_AMAZON_ASIN",
    "UDF_AMAZON_VENDOR_DISCOUNT", "UDF_AMAZON_VENDOR_PRICE", "UDF_AMAZON_VENDOR_PRICE_DATE",
]

# Marketing content, one row per item (normally), keyed by ItemCode.
PRODUCT_INFO_COLUMNS = [
    "Title70", "Title100", "Title150", "Header", "Category1", "Category2", "Category3",
    "Features", "Description", "ImageUrl", "ProductUrl", "DatasheetUrl", "ManualUrl",
    "QuickstartUrl", "BrochureUrl", "VideoUrl", "Keywords", "MetaDescription",
    "MetaKeywords", "InformationSource", "PersonUpdated", "Components", "DateUpdated",
    "MainOrAccessory", "MainUnits", "Accessories", "RelatedProducts", "AdditionalImages",
    "Specs",
]

# content_general without its key and product line.
GENERAL_COLUMNS = [
    "MagentoId", "Condition", "ProductFamily", "CategoryId", "Length", "Width", "Height",
    "ShipLength", "ShipWidth", "ShipHeight", "PriceListDescription", "ClearanceCategory",
    "ClearanceFlag", "RFQEnabled",
]

GOOGLE_COLUMNS = ["GoogleId", "GoogleProductCategory", "GoogleProductType"]

# The content half of the catalog, in catalog order (after ItemCode).
CONTENT_COLUMNS = PRODUCT_INFO_COLUMNS + GENERAL_COLUMNS + ["IsNewStyle"] + GOOGLE_COLUMNS

CATALOG_COLUMNS = ERP_CATALOG_COLUMNS + CONTENT_COLUMNS
assert len(CATALOG_COLUMNS) == 96

PRICE_COLUMNS = [
    "StandardUnitCost", "StandardUnitPrice", "SuggestedRetailPrice", "UDF_MAP_PRICE",
    "UDF_GSA_TEMP_PRICE", "UDF_AMAZON_VENDOR_PRICE",
]

# Y/N sales-channel flags of the ERP.
CHANNEL_COLUMNS = [
    "UDF_ISAMAZ002", "UDF_ISAMAZ009", "UDF_ISEBAY", "UDF_ISNEWEGG", "UDF_ISGLOBAL",
    "UDF_ISJET", "UDF_ISWALMART",
]

# The three SKU lists of the content store, by association kind.
ASSOCIATION_SOURCES = {
    "related": "RelatedProducts",
    "accessory": "Accessories",
    "mainUnit": "MainUnits",
}

PLAIN, PRICE, METRIC, YES_NO, LINK = "plain", "price", "metric", "yes_no", "link"


@dataclass(frozen=True)
class Attribute:
    """One outgoing attribute: its name, catalog source column and envelope kind."""

    name: str
    source: str
    kind: str = PLAIN
    unit: str | None = None
    currency: str | None = None


def default_unit(name: str) -> str:
    """Weights are sent in pounds, every other measure in inches."""
    return "POUND" if ("weight" in name or "Weight" in name) else "INCH"


def _metric(name: str, source: str) -> Attribute:
    return Attribute(name, source, METRIC, unit=default_unit(name))


def _price(name: str, source: str) -> Attribute:
    return Attribute(name, source, PRICE, currency="USD")


# The catalog service's attribute names and the catalog columns they come
# from, in the order the service lists them: 59 plain attributes, 6 prices
# and 7 measures. Six plain attributes are Y/N flags sent as 'True'/'False';
# google_link is derived from the product URL, product-line style and key.
PRODUCT_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("VendorAlias", "VendorAliasItemNo"),
    Attribute("Catalog", "UDF_CATALOG_NO"),
    Attribute("UPC", "UDF_UPC"),
    Attribute("GTIN", "UDF_GTIN14"),
    Attribute("VendorPriceDate", "UDF_VENDOR_PRICE_DATE"),
    Attribute("COO", "UDF_COUNTRY_OF_ORIGIN_TEMP"),
    Attribute("Brand", "ProductLine"),
    Attribute("ProductType", "ProductType"),
    Attribute("Replacement", "UDF_REPLACEMENT_ITEM"),
    Attribute("freeship_excluded", "UDF_SHIPPING_EXCLUSION", YES_NO),
    Attribute("SageCreatedDate", "DateCreated"),
    Attribute("GsaPriceDate", "UDF_GSA_PRICE_DATE"),
    Attribute("GsaTempPriceDate", "UDF_GSA_TEMP_PRICE_DATE"),
    Attribute("OnAmazonVendor", "UDF_ISAMAZ009", YES_NO),
    Attribute("OnNewEgg", "UDF_ISNEWEGG", YES_NO),
    Attribute("OnGlobal", "UDF_ISGLOBAL", YES_NO),
    Attribute("OnJet", "UDF_ISJET", YES_NO),
    Attribute("OnWalmart", "UDF_ISWALMART", YES_NO),
    Attribute("AmazonSKU", "UDF_AMAZON_SKU"),
    Attribute("AmazonASIN", "UDF_AMAZON_ASIN"),
    Attribute("AmazonVendorDiscount", "UDF_AMAZON_VENDOR_DISCOUNT"),
    Attribute("AmazonVendorPriceDate", "UDF_AMAZON_VENDOR_PRICE_DATE"),
    Attribute("Title70", "Title70"),
    Attribute("Title100", "Title100"),
    Attribute("Title150", "Title150"),
    Attribute("Header", "Header"),
    Attribute("webCategory1", "Category1"),
    Attribute("webCategory2", "Category2"),
    Attribute("webCategory3", "Category3"),
    Attribute("TextOnlyFeatures", "Features"),
    Attribute("TextOnlyDescription", "Description"),
    Attribute("ImageUrl", "ImageUrl"),
    Attribute("ProductUrl", "ProductUrl"),
    Attribute("DatasheetUrl", "DatasheetUrl"),
    Attribute("ManualUrl", "ManualUrl"),
    Attribute("QuickstartUrl", "QuickstartUrl"),
    Attribute("BrochureUrl", "BrochureUrl"),
    Attribute("VideoUrl", "VideoUrl"),
    Attribute("Keywords", "Keywords"),
    Attribute("MetaDescription", "MetaDescription"),
    Attribute("MetaKeywords", "MetaKeywords"),
    Attribute("InformationSource", "InformationSource"),
    Attribute("TextOnlyComponents", "Components"),
    Attribute("MainOrAccessory", "MainOrAccessory"),
    Attribute("MainUnits", "MainUnits"),
    Attribute("Accessories", "Accessories"),
    Attribute("RelatedProducts", "RelatedProducts"),
    Attribute("AdditionalImages", "AdditionalImages"),
    Attribute("Specs", "Specs"),
    Attribute("DisplayName", "UDF_WEB_DISPLAY_MODEL_NUMBER"),
    Attribute("Condition", "Condition"),
    Attribute("ProductFamily", "ProductFamily"),
    Attribute("PriceListDescription", "PriceListDescription"),
    Attribute("GoogleId", "GoogleId"),
    Attribute("google_description", "Title150"),
    Attribute("google_product_type", "GoogleProductType"),
    Attribute("google_product_category", "GoogleProductCategory"),
    Attribute("google_link", "ProductUrl", LINK),
    Attribute("google_mpn", "VendorAliasItemNo"),
    _price("Cost", "StandardUnitCost"),
    _price("SalePrice", "StandardUnitPrice"),
    _price("MSRP", "SuggestedRetailPrice"),
    _price("MAP", "UDF_MAP_PRICE"),
    _price("GsaTempPrice", "UDF_GSA_TEMP_PRICE"),
    _price("AmazonVendorPrice", "UDF_AMAZON_VENDOR_PRICE"),
    _metric("product_weight", "ShipWeight"),
    _metric("ProductLength", "Length"),
    _metric("ProductWidth", "Width"),
    _metric("ProductHeight", "Height"),
    _metric("ShippingLength", "ShipLength"),
    _metric("ShippingWidth", "ShipWidth"),
    _metric("ShippingHeight", "ShipHeight"),
)
assert len(PRODUCT_ATTRIBUTES) == 72


def validate_attributes(attributes, columns) -> None:
    """Fail when the plan is built if an attribute names a column the catalog lacks."""
    have = set(columns)
    missing = sorted({a.source for a in attributes} - have)
    if missing:
        raise ValueError(f"attribute sources not in the catalog: {missing}")
    names = [a.name for a in attributes]
    if len(set(names)) != len(names):
        raise ValueError("attribute names must be unique")


# Column types of the source and log tables. Reading with a declared schema
# skips footer sampling when a job is planned, and fails early on drift.
_DECIMALS = {
    "StandardUnitCost", "StandardUnitPrice", "SuggestedRetailPrice", "UDF_MAP_PRICE",
    "ShipWeight", "UDF_PACK_QUANTITY", "UDF_LOWEST_PRICE", "UDF_GSA_PRICE",
    "UDF_GSA_TEMP_PRICE", "UDF_AMAZON_VENDOR_DISCOUNT", "UDF_AMAZON_VENDOR_PRICE",
    "MinimumOrderQty", "ReorderPointQty", "Length", "Width", "Height", "ShipLength",
    "ShipWidth", "ShipHeight",
}
_DATES = {
    "UDF_VENDOR_PRICE_DATE", "DateCreated", "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE_DATE",
    "UDF_AMAZON_VENDOR_PRICE_DATE", "DateUpdated",
}


def _column_type(name: str) -> str:
    if name in _DECIMALS:
        return "decimal(18,2)"
    if name in _DATES:
        return "date"
    if name == "IsNewStyle":
        return "boolean"
    return "string"


def _ddl(columns: list[str]) -> str:
    return ", ".join(f"`{c}` {_column_type(c)}" for c in columns)


TABLE_SCHEMAS = {
    "erp_item": _ddl(ERP_ITEM_COLUMNS),
    "item_vendor": _ddl(["ItemCode", "VendorNo", "VendorAliasItemNo"]),
    "item_warehouse": _ddl(["ItemCode", "WarehouseCode", "MinimumOrderQty", "ReorderPointQty"]),
    "product_line": _ddl(["ProductLine", "IsNewStyle"]),
    "content_general": _ddl(["ItemCode", "ProductLine"] + GENERAL_COLUMNS),
    "content_google": _ddl(["ItemCode"] + GOOGLE_COLUMNS),
    "product_info": _ddl(["ItemCode"] + PRODUCT_INFO_COLUMNS),
    "catalog_snapshot": _ddl(CATALOG_COLUMNS),
    "pim_responses": ("response_id bigint, run_id bigint, phase string, batch_no int, "
                      "received_at timestamp_ntz, body string, transport_error string"),
    "sync_runs": ("run_id bigint, run_date date, started_at timestamp_ntz, "
                  "ended_at timestamp_ntz, triggered_by string"),
    "pim_values": ("identifier string, field string, data string, unit string, currency string, "
                   "products array<string>"),
    "alert_routes": ("kind string, title_prefix string, description string, status string, "
                     "assignees string, folder string"),
}
