WITH it AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("InactiveItem", ' ') AS "InactiveItem", rtrim("UDF_CATALOG_NO", ' ') AS "UDF_CATALOG_NO", rtrim("UDF_UPC", ' ') AS "UDF_UPC", rtrim("UDF_GTIN14", ' ') AS "UDF_GTIN14", rtrim("UDF_WEB_DISPLAY_MODEL_NUMBER", ' ') AS "UDF_WEB_DISPLAY_MODEL_NUMBER", "StandardUnitCost", "StandardUnitPrice", "SuggestedRetailPrice", rtrim("Category4", ' ') AS "Category4", "UDF_MAP_PRICE", "UDF_VENDOR_PRICE_DATE", "ShipWeight", rtrim("UDF_COUNTRY_OF_ORIGIN_TEMP", ' ') AS "UDF_COUNTRY_OF_ORIGIN_TEMP", rtrim("UDF_ECCN", ' ') AS "UDF_ECCN", rtrim("UDF_SCHEDULE_B_NUMBER", ' ') AS "UDF_SCHEDULE_B_NUMBER", "UDF_PACK_QUANTITY", rtrim("ProductLine", ' ') AS "ProductLine", rtrim("ProductType", ' ') AS "ProductType", rtrim("UDF_REPLACEMENT_ITEM", ' ') AS "UDF_REPLACEMENT_ITEM", rtrim("UDF_ON_CLEARANCE", ' ') AS "UDF_ON_CLEARANCE", rtrim("UDF_DRP_SHP_ONLY", ' ') AS "UDF_DRP_SHP_ONLY", rtrim("UDF_SHIPPING_EXCLUSION", ' ') AS "UDF_SHIPPING_EXCLUSION", rtrim("PrimaryVendorNo", ' ') AS "PrimaryVendorNo", rtrim("UDF_REVIEW_REQUIRED", ' ') AS "UDF_REVIEW_REQUIRED", rtrim("UDF_RFQ", ' ') AS "UDF_RFQ", rtrim("UDF_DISCONTINUED_STATUS", ' ') AS "UDF_DISCONTINUED_STATUS", "DateCreated", "UDF_LOWEST_PRICE", "UDF_GSA_PRICE", "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE", "UDF_GSA_TEMP_PRICE_DATE", rtrim("UDF_SPECIALORDER", ' ') AS "UDF_SPECIALORDER", rtrim("UDF_ISAMAZ002", ' ') AS "UDF_ISAMAZ002", rtrim("UDF_ISAMAZ009", ' ') AS "UDF_ISAMAZ009", rtrim("UDF_ISEBAY", ' ') AS "UDF_ISEBAY", rtrim("UDF_ISNEWEGG", ' ') AS "UDF_ISNEWEGG", rtrim("UDF_ISGLOBAL", ' ') AS "UDF_ISGLOBAL", rtrim("UDF_ISJET", ' ') AS "UDF_ISJET", rtrim("UDF_ISWALMART", ' ') AS "UDF_ISWALMART", rtrim("UDF_AMAZON_SKU", ' ') AS "UDF_AMAZON_SKU", rtrim("UDF_AMAZON_ASIN", ' ') AS "UDF_AMAZON_ASIN", "UDF_AMAZON_VENDOR_DISCOUNT", "UDF_AMAZON_VENDOR_PRICE", "UDF_AMAZON_VENDOR_PRICE_DATE", rtrim("ItemCondition", ' ') AS "ItemCondition" FROM erp_item)
SELECT 'UDF_ISAMAZ002' AS channel, count(*) FILTER (WHERE "UDF_ISAMAZ002" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISAMAZ002" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISAMAZ002" IS NULL OR "UDF_ISAMAZ002" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISAMAZ009' AS channel, count(*) FILTER (WHERE "UDF_ISAMAZ009" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISAMAZ009" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISAMAZ009" IS NULL OR "UDF_ISAMAZ009" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISEBAY' AS channel, count(*) FILTER (WHERE "UDF_ISEBAY" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISEBAY" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISEBAY" IS NULL OR "UDF_ISEBAY" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISNEWEGG' AS channel, count(*) FILTER (WHERE "UDF_ISNEWEGG" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISNEWEGG" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISNEWEGG" IS NULL OR "UDF_ISNEWEGG" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISGLOBAL' AS channel, count(*) FILTER (WHERE "UDF_ISGLOBAL" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISGLOBAL" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISGLOBAL" IS NULL OR "UDF_ISGLOBAL" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISJET' AS channel, count(*) FILTER (WHERE "UDF_ISJET" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISJET" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISJET" IS NULL OR "UDF_ISJET" NOT IN ('Y', 'N')) AS n_other FROM it
UNION ALL
SELECT 'UDF_ISWALMART' AS channel, count(*) FILTER (WHERE "UDF_ISWALMART" = 'Y') AS n_yes, count(*) FILTER (WHERE "UDF_ISWALMART" = 'N') AS n_no, count(*) FILTER (WHERE "UDF_ISWALMART" IS NULL OR "UDF_ISWALMART" NOT IN ('Y', 'N')) AS n_other FROM it
