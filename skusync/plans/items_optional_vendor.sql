WITH it AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("InactiveItem", ' ') AS "InactiveItem", rtrim("UDF_CATALOG_NO", ' ') AS "UDF_CATALOG_NO", rtrim("UDF_UPC", ' ') AS "UDF_UPC", rtrim("UDF_GTIN14", ' ') AS "UDF_GTIN14", rtrim("UDF_WEB_DISPLAY_MODEL_NUMBER", ' ') AS "UDF_WEB_DISPLAY_MODEL_NUMBER", "StandardUnitCost", "StandardUnitPrice", "SuggestedRetailPrice", rtrim("Category4", ' ') AS "Category4", "UDF_MAP_PRICE", "UDF_VENDOR_PRICE_DATE", "ShipWeight", rtrim("UDF_COUNTRY_OF_ORIGIN_TEMP", ' ') AS "UDF_COUNTRY_OF_ORIGIN_TEMP", rtrim("UDF_ECCN", ' ') AS "UDF_ECCN", rtrim("UDF_SCHEDULE_B_NUMBER", ' ') AS "UDF_SCHEDULE_B_NUMBER", "UDF_PACK_QUANTITY", rtrim("ProductLine", ' ') AS "ProductLine", rtrim("ProductType", ' ') AS "ProductType", rtrim("UDF_REPLACEMENT_ITEM", ' ') AS "UDF_REPLACEMENT_ITEM", rtrim("UDF_ON_CLEARANCE", ' ') AS "UDF_ON_CLEARANCE", rtrim("UDF_DRP_SHP_ONLY", ' ') AS "UDF_DRP_SHP_ONLY", rtrim("UDF_SHIPPING_EXCLUSION", ' ') AS "UDF_SHIPPING_EXCLUSION", rtrim("PrimaryVendorNo", ' ') AS "PrimaryVendorNo", rtrim("UDF_REVIEW_REQUIRED", ' ') AS "UDF_REVIEW_REQUIRED", rtrim("UDF_RFQ", ' ') AS "UDF_RFQ", rtrim("UDF_DISCONTINUED_STATUS", ' ') AS "UDF_DISCONTINUED_STATUS", "DateCreated", "UDF_LOWEST_PRICE", "UDF_GSA_PRICE", "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE", "UDF_GSA_TEMP_PRICE_DATE", rtrim("UDF_SPECIALORDER", ' ') AS "UDF_SPECIALORDER", rtrim("UDF_ISAMAZ002", ' ') AS "UDF_ISAMAZ002", rtrim("UDF_ISAMAZ009", ' ') AS "UDF_ISAMAZ009", rtrim("UDF_ISEBAY", ' ') AS "UDF_ISEBAY", rtrim("UDF_ISNEWEGG", ' ') AS "UDF_ISNEWEGG", rtrim("UDF_ISGLOBAL", ' ') AS "UDF_ISGLOBAL", rtrim("UDF_ISJET", ' ') AS "UDF_ISJET", rtrim("UDF_ISWALMART", ' ') AS "UDF_ISWALMART", rtrim("UDF_AMAZON_SKU", ' ') AS "UDF_AMAZON_SKU", rtrim("UDF_AMAZON_ASIN", ' ') AS "UDF_AMAZON_ASIN", "UDF_AMAZON_VENDOR_DISCOUNT", "UDF_AMAZON_VENDOR_PRICE", "UDF_AMAZON_VENDOR_PRICE_DATE", rtrim("ItemCondition", ' ') AS "ItemCondition" FROM erp_item),
iv AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("VendorNo", ' ') AS "VendorNo", rtrim("VendorAliasItemNo", ' ') AS "VendorAliasItemNo" FROM item_vendor),
iw AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("WarehouseCode", ' ') AS "WarehouseCode", "MinimumOrderQty", "ReorderPointQty" FROM item_warehouse)
SELECT it."ItemCode", it."InactiveItem", iv."VendorAliasItemNo", it."UDF_CATALOG_NO", it."UDF_UPC", it."UDF_GTIN14", it."UDF_WEB_DISPLAY_MODEL_NUMBER", it."StandardUnitCost", it."StandardUnitPrice", it."SuggestedRetailPrice", it."Category4", it."UDF_MAP_PRICE", it."UDF_VENDOR_PRICE_DATE", it."ShipWeight", it."UDF_COUNTRY_OF_ORIGIN_TEMP", it."UDF_ECCN", it."UDF_SCHEDULE_B_NUMBER", it."UDF_PACK_QUANTITY", it."ProductLine", it."ProductType", it."UDF_REPLACEMENT_ITEM", it."UDF_ON_CLEARANCE", it."UDF_DRP_SHP_ONLY", it."UDF_SHIPPING_EXCLUSION", iw."MinimumOrderQty", it."PrimaryVendorNo", iw."ReorderPointQty", it."UDF_REVIEW_REQUIRED", it."UDF_RFQ", it."UDF_DISCONTINUED_STATUS", it."DateCreated", it."UDF_LOWEST_PRICE", it."UDF_GSA_PRICE", it."UDF_GSA_PRICE_DATE", it."UDF_GSA_TEMP_PRICE", it."UDF_GSA_TEMP_PRICE_DATE", it."UDF_SPECIALORDER", it."UDF_ISAMAZ002", it."UDF_ISAMAZ009", it."UDF_ISEBAY", it."UDF_ISNEWEGG", it."UDF_ISGLOBAL", it."UDF_ISJET", it."UDF_ISWALMART", it."UDF_AMAZON_SKU", it."UDF_AMAZON_ASIN", it."UDF_AMAZON_VENDOR_DISCOUNT", it."UDF_AMAZON_VENDOR_PRICE", it."UDF_AMAZON_VENDOR_PRICE_DATE" FROM it JOIN iv ON it."ItemCode" = iv."ItemCode" AND it."PrimaryVendorNo" = iv."VendorNo" JOIN iw ON it."ItemCode" = iw."ItemCode" AND iw."WarehouseCode" = '000'
UNION ALL
SELECT it."ItemCode", it."InactiveItem", CAST(NULL AS VARCHAR) AS "VendorAliasItemNo", it."UDF_CATALOG_NO", it."UDF_UPC", it."UDF_GTIN14", it."UDF_WEB_DISPLAY_MODEL_NUMBER", it."StandardUnitCost", it."StandardUnitPrice", it."SuggestedRetailPrice", it."Category4", it."UDF_MAP_PRICE", it."UDF_VENDOR_PRICE_DATE", it."ShipWeight", it."UDF_COUNTRY_OF_ORIGIN_TEMP", it."UDF_ECCN", it."UDF_SCHEDULE_B_NUMBER", it."UDF_PACK_QUANTITY", it."ProductLine", it."ProductType", it."UDF_REPLACEMENT_ITEM", it."UDF_ON_CLEARANCE", it."UDF_DRP_SHP_ONLY", it."UDF_SHIPPING_EXCLUSION", iw."MinimumOrderQty", it."PrimaryVendorNo", iw."ReorderPointQty", it."UDF_REVIEW_REQUIRED", it."UDF_RFQ", it."UDF_DISCONTINUED_STATUS", it."DateCreated", it."UDF_LOWEST_PRICE", it."UDF_GSA_PRICE", it."UDF_GSA_PRICE_DATE", it."UDF_GSA_TEMP_PRICE", it."UDF_GSA_TEMP_PRICE_DATE", it."UDF_SPECIALORDER", it."UDF_ISAMAZ002", it."UDF_ISAMAZ009", it."UDF_ISEBAY", it."UDF_ISNEWEGG", it."UDF_ISGLOBAL", it."UDF_ISJET", it."UDF_ISWALMART", it."UDF_AMAZON_SKU", it."UDF_AMAZON_ASIN", it."UDF_AMAZON_VENDOR_DISCOUNT", it."UDF_AMAZON_VENDOR_PRICE", it."UDF_AMAZON_VENDOR_PRICE_DATE" FROM it JOIN iw ON it."ItemCode" = iw."ItemCode" AND iw."WarehouseCode" = '000' WHERE it."PrimaryVendorNo" IS NULL
