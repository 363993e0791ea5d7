WITH it AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("InactiveItem", ' ') AS "InactiveItem", rtrim("UDF_CATALOG_NO", ' ') AS "UDF_CATALOG_NO", rtrim("UDF_UPC", ' ') AS "UDF_UPC", rtrim("UDF_GTIN14", ' ') AS "UDF_GTIN14", rtrim("UDF_WEB_DISPLAY_MODEL_NUMBER", ' ') AS "UDF_WEB_DISPLAY_MODEL_NUMBER", "StandardUnitCost", "StandardUnitPrice", "SuggestedRetailPrice", rtrim("Category4", ' ') AS "Category4", "UDF_MAP_PRICE", "UDF_VENDOR_PRICE_DATE", "ShipWeight", rtrim("UDF_COUNTRY_OF_ORIGIN_TEMP", ' ') AS "UDF_COUNTRY_OF_ORIGIN_TEMP", rtrim("UDF_ECCN", ' ') AS "UDF_ECCN", rtrim("UDF_SCHEDULE_B_NUMBER", ' ') AS "UDF_SCHEDULE_B_NUMBER", "UDF_PACK_QUANTITY", rtrim("ProductLine", ' ') AS "ProductLine", rtrim("ProductType", ' ') AS "ProductType", rtrim("UDF_REPLACEMENT_ITEM", ' ') AS "UDF_REPLACEMENT_ITEM", rtrim("UDF_ON_CLEARANCE", ' ') AS "UDF_ON_CLEARANCE", rtrim("UDF_DRP_SHP_ONLY", ' ') AS "UDF_DRP_SHP_ONLY", rtrim("UDF_SHIPPING_EXCLUSION", ' ') AS "UDF_SHIPPING_EXCLUSION", rtrim("PrimaryVendorNo", ' ') AS "PrimaryVendorNo", rtrim("UDF_REVIEW_REQUIRED", ' ') AS "UDF_REVIEW_REQUIRED", rtrim("UDF_RFQ", ' ') AS "UDF_RFQ", rtrim("UDF_DISCONTINUED_STATUS", ' ') AS "UDF_DISCONTINUED_STATUS", "DateCreated", "UDF_LOWEST_PRICE", "UDF_GSA_PRICE", "UDF_GSA_PRICE_DATE", "UDF_GSA_TEMP_PRICE", "UDF_GSA_TEMP_PRICE_DATE", rtrim("UDF_SPECIALORDER", ' ') AS "UDF_SPECIALORDER", rtrim("UDF_ISAMAZ002", ' ') AS "UDF_ISAMAZ002", rtrim("UDF_ISAMAZ009", ' ') AS "UDF_ISAMAZ009", rtrim("UDF_ISEBAY", ' ') AS "UDF_ISEBAY", rtrim("UDF_ISNEWEGG", ' ') AS "UDF_ISNEWEGG", rtrim("UDF_ISGLOBAL", ' ') AS "UDF_ISGLOBAL", rtrim("UDF_ISJET", ' ') AS "UDF_ISJET", rtrim("UDF_ISWALMART", ' ') AS "UDF_ISWALMART", rtrim("UDF_AMAZON_SKU", ' ') AS "UDF_AMAZON_SKU", rtrim("UDF_AMAZON_ASIN", ' ') AS "UDF_AMAZON_ASIN", "UDF_AMAZON_VENDOR_DISCOUNT", "UDF_AMAZON_VENDOR_PRICE", "UDF_AMAZON_VENDOR_PRICE_DATE", rtrim("ItemCondition", ' ') AS "ItemCondition" FROM erp_item),
iv AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("VendorNo", ' ') AS "VendorNo", rtrim("VendorAliasItemNo", ' ') AS "VendorAliasItemNo" FROM item_vendor),
iw AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("WarehouseCode", ' ') AS "WarehouseCode", "MinimumOrderQty", "ReorderPointQty" FROM item_warehouse),
erp AS (SELECT it."ItemCode", it."InactiveItem", iv."VendorAliasItemNo", it."UDF_CATALOG_NO", it."UDF_UPC", it."UDF_GTIN14", it."UDF_WEB_DISPLAY_MODEL_NUMBER", it."StandardUnitCost", it."StandardUnitPrice", it."SuggestedRetailPrice", it."Category4", it."UDF_MAP_PRICE", it."UDF_VENDOR_PRICE_DATE", it."ShipWeight", it."UDF_COUNTRY_OF_ORIGIN_TEMP", it."UDF_ECCN", it."UDF_SCHEDULE_B_NUMBER", it."UDF_PACK_QUANTITY", it."ProductLine", it."ProductType", it."UDF_REPLACEMENT_ITEM", it."UDF_ON_CLEARANCE", it."UDF_DRP_SHP_ONLY", it."UDF_SHIPPING_EXCLUSION", iw."MinimumOrderQty", it."PrimaryVendorNo", iw."ReorderPointQty", it."UDF_REVIEW_REQUIRED", it."UDF_RFQ", it."UDF_DISCONTINUED_STATUS", it."DateCreated", it."UDF_LOWEST_PRICE", it."UDF_GSA_PRICE", it."UDF_GSA_PRICE_DATE", it."UDF_GSA_TEMP_PRICE", it."UDF_GSA_TEMP_PRICE_DATE", it."UDF_SPECIALORDER", it."UDF_ISAMAZ002", it."UDF_ISAMAZ009", it."UDF_ISEBAY", it."UDF_ISNEWEGG", it."UDF_ISGLOBAL", it."UDF_ISJET", it."UDF_ISWALMART", it."UDF_AMAZON_SKU", it."UDF_AMAZON_ASIN", it."UDF_AMAZON_VENDOR_DISCOUNT", it."UDF_AMAZON_VENDOR_PRICE", it."UDF_AMAZON_VENDOR_PRICE_DATE" FROM it JOIN iv ON it."ItemCode" = iv."ItemCode" AND it."PrimaryVendorNo" = iv."VendorNo" JOIN iw ON it."ItemCode" = iw."ItemCode" AND iw."WarehouseCode" = '000' UNION ALL SELECT it."ItemCode", it."InactiveItem", CAST(NULL AS VARCHAR) AS "VendorAliasItemNo", it."UDF_CATALOG_NO", it."UDF_UPC", it."UDF_GTIN14", it."UDF_WEB_DISPLAY_MODEL_NUMBER", it."StandardUnitCost", it."StandardUnitPrice", it."SuggestedRetailPrice", it."Category4", it."UDF_MAP_PRICE", it."UDF_VENDOR_PRICE_DATE", it."ShipWeight", it."UDF_COUNTRY_OF_ORIGIN_TEMP", it."UDF_ECCN", it."UDF_SCHEDULE_B_NUMBER", it."UDF_PACK_QUANTITY", it."ProductLine", it."ProductType", it."UDF_REPLACEMENT_ITEM", it."UDF_ON_CLEARANCE", it."UDF_DRP_SHP_ONLY", it."UDF_SHIPPING_EXCLUSION", iw."MinimumOrderQty", it."PrimaryVendorNo", iw."ReorderPointQty", it."UDF_REVIEW_REQUIRED", it."UDF_RFQ", it."UDF_DISCONTINUED_STATUS", it."DateCreated", it."UDF_LOWEST_PRICE", it."UDF_GSA_PRICE", it."UDF_GSA_PRICE_DATE", it."UDF_GSA_TEMP_PRICE", it."UDF_GSA_TEMP_PRICE_DATE", it."UDF_SPECIALORDER", it."UDF_ISAMAZ002", it."UDF_ISAMAZ009", it."UDF_ISEBAY", it."UDF_ISNEWEGG", it."UDF_ISGLOBAL", it."UDF_ISJET", it."UDF_ISWALMART", it."UDF_AMAZON_SKU", it."UDF_AMAZON_ASIN", it."UDF_AMAZON_VENDOR_DISCOUNT", it."UDF_AMAZON_VENDOR_PRICE", it."UDF_AMAZON_VENDOR_PRICE_DATE" FROM it JOIN iw ON it."ItemCode" = iw."ItemCode" AND iw."WarehouseCode" = '000' WHERE it."PrimaryVendorNo" IS NULL),
content AS (SELECT pi."ItemCode", pi."Title70", pi."Title100", pi."Title150", pi."Header", pi."Category1", pi."Category2", pi."Category3", pi."Features", pi."Description", pi."ImageUrl", pi."ProductUrl", pi."DatasheetUrl", pi."ManualUrl", pi."QuickstartUrl", pi."BrochureUrl", pi."VideoUrl", pi."Keywords", pi."MetaDescription", pi."MetaKeywords", pi."InformationSource", pi."PersonUpdated", pi."Components", pi."DateUpdated", pi."MainOrAccessory", pi."MainUnits", pi."Accessories", pi."RelatedProducts", pi."AdditionalImages", pi."Specs", g."MagentoId", g."Condition", g."ProductFamily", g."CategoryId", g."Length", g."Width", g."Height", g."ShipLength", g."ShipWidth", g."ShipHeight", g."PriceListDescription", g."ClearanceCategory", g."ClearanceFlag", g."RFQEnabled", pl."IsNewStyle", go."GoogleId", go."GoogleProductCategory", go."GoogleProductType" FROM content_general g LEFT JOIN product_line pl ON g."ProductLine" = pl."ProductLine" LEFT JOIN content_google go ON g."ItemCode" = go."ItemCode" LEFT JOIN product_info pi ON g."ItemCode" = pi."ItemCode"),
catalog AS (SELECT erp.*, content."Title70", content."Title100", content."Title150", content."Header", content."Category1", content."Category2", content."Category3", content."Features", content."Description", content."ImageUrl", content."ProductUrl", content."DatasheetUrl", content."ManualUrl", content."QuickstartUrl", content."BrochureUrl", content."VideoUrl", content."Keywords", content."MetaDescription", content."MetaKeywords", content."InformationSource", content."PersonUpdated", content."Components", content."DateUpdated", content."MainOrAccessory", content."MainUnits", content."Accessories", content."RelatedProducts", content."AdditionalImages", content."Specs", content."MagentoId", content."Condition", content."ProductFamily", content."CategoryId", content."Length", content."Width", content."Height", content."ShipLength", content."ShipWidth", content."ShipHeight", content."PriceListDescription", content."ClearanceCategory", content."ClearanceFlag", content."RFQEnabled", content."IsNewStyle", content."GoogleId", content."GoogleProductCategory", content."GoogleProductType" FROM erp LEFT JOIN content ON erp."ItemCode" = content."ItemCode")
SELECT 'ItemCode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ItemCode" IS NULL OR "ItemCode" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'InactiveItem' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "InactiveItem" IS NULL OR "InactiveItem" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'VendorAliasItemNo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "VendorAliasItemNo" IS NULL OR "VendorAliasItemNo" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_CATALOG_NO' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_CATALOG_NO" IS NULL OR "UDF_CATALOG_NO" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_UPC' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_UPC" IS NULL OR "UDF_UPC" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_GTIN14' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_GTIN14" IS NULL OR "UDF_GTIN14" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_WEB_DISPLAY_MODEL_NUMBER' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_WEB_DISPLAY_MODEL_NUMBER" IS NULL OR "UDF_WEB_DISPLAY_MODEL_NUMBER" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'StandardUnitCost' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "StandardUnitCost" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'StandardUnitPrice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "StandardUnitPrice" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'SuggestedRetailPrice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "SuggestedRetailPrice" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'Category4' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Category4" IS NULL OR "Category4" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_MAP_PRICE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_MAP_PRICE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_VENDOR_PRICE_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_VENDOR_PRICE_DATE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'ShipWeight' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ShipWeight" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_COUNTRY_OF_ORIGIN_TEMP' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_COUNTRY_OF_ORIGIN_TEMP" IS NULL OR "UDF_COUNTRY_OF_ORIGIN_TEMP" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ECCN' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ECCN" IS NULL OR "UDF_ECCN" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_SCHEDULE_B_NUMBER' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_SCHEDULE_B_NUMBER" IS NULL OR "UDF_SCHEDULE_B_NUMBER" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_PACK_QUANTITY' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_PACK_QUANTITY" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'ProductLine' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ProductLine" IS NULL OR "ProductLine" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ProductType' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ProductType" IS NULL OR "ProductType" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_REPLACEMENT_ITEM' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_REPLACEMENT_ITEM" IS NULL OR "UDF_REPLACEMENT_ITEM" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ON_CLEARANCE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ON_CLEARANCE" IS NULL OR "UDF_ON_CLEARANCE" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_DRP_SHP_ONLY' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_DRP_SHP_ONLY" IS NULL OR "UDF_DRP_SHP_ONLY" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_SHIPPING_EXCLUSION' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_SHIPPING_EXCLUSION" IS NULL OR "UDF_SHIPPING_EXCLUSION" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'MinimumOrderQty' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MinimumOrderQty" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'PrimaryVendorNo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PrimaryVendorNo" IS NULL OR "PrimaryVendorNo" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ReorderPointQty' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ReorderPointQty" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_REVIEW_REQUIRED' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_REVIEW_REQUIRED" IS NULL OR "UDF_REVIEW_REQUIRED" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_RFQ' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_RFQ" IS NULL OR "UDF_RFQ" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_DISCONTINUED_STATUS' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_DISCONTINUED_STATUS" IS NULL OR "UDF_DISCONTINUED_STATUS" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'DateCreated' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "DateCreated" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_LOWEST_PRICE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_LOWEST_PRICE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_GSA_PRICE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_GSA_PRICE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_GSA_PRICE_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_GSA_PRICE_DATE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_GSA_TEMP_PRICE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_GSA_TEMP_PRICE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_GSA_TEMP_PRICE_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_GSA_TEMP_PRICE_DATE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_SPECIALORDER' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_SPECIALORDER" IS NULL OR "UDF_SPECIALORDER" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISAMAZ002' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISAMAZ002" IS NULL OR "UDF_ISAMAZ002" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISAMAZ009' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISAMAZ009" IS NULL OR "UDF_ISAMAZ009" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISEBAY' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISEBAY" IS NULL OR "UDF_ISEBAY" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISNEWEGG' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISNEWEGG" IS NULL OR "UDF_ISNEWEGG" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISGLOBAL' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISGLOBAL" IS NULL OR "UDF_ISGLOBAL" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISJET' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISJET" IS NULL OR "UDF_ISJET" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_ISWALMART' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_ISWALMART" IS NULL OR "UDF_ISWALMART" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_AMAZON_SKU' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_AMAZON_SKU" IS NULL OR "UDF_AMAZON_SKU" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_AMAZON_ASIN' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_AMAZON_ASIN" IS NULL OR "UDF_AMAZON_ASIN" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_AMAZON_VENDOR_DISCOUNT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_AMAZON_VENDOR_DISCOUNT" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_AMAZON_VENDOR_PRICE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_AMAZON_VENDOR_PRICE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'UDF_AMAZON_VENDOR_PRICE_DATE' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "UDF_AMAZON_VENDOR_PRICE_DATE" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'Title70' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Title70" IS NULL OR "Title70" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Title100' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Title100" IS NULL OR "Title100" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Title150' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Title150" IS NULL OR "Title150" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Header' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Header" IS NULL OR "Header" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Category1' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Category1" IS NULL OR "Category1" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Category2' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Category2" IS NULL OR "Category2" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Category3' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Category3" IS NULL OR "Category3" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Features' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Features" IS NULL OR "Features" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Description" IS NULL OR "Description" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ImageUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ImageUrl" IS NULL OR "ImageUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ProductUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ProductUrl" IS NULL OR "ProductUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'DatasheetUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "DatasheetUrl" IS NULL OR "DatasheetUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ManualUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ManualUrl" IS NULL OR "ManualUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'QuickstartUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "QuickstartUrl" IS NULL OR "QuickstartUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'BrochureUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "BrochureUrl" IS NULL OR "BrochureUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'VideoUrl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "VideoUrl" IS NULL OR "VideoUrl" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Keywords' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Keywords" IS NULL OR "Keywords" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'MetaDescription' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MetaDescription" IS NULL OR "MetaDescription" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'MetaKeywords' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MetaKeywords" IS NULL OR "MetaKeywords" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'InformationSource' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "InformationSource" IS NULL OR "InformationSource" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'PersonUpdated' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PersonUpdated" IS NULL OR "PersonUpdated" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Components' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Components" IS NULL OR "Components" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'DateUpdated' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "DateUpdated" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'MainOrAccessory' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MainOrAccessory" IS NULL OR "MainOrAccessory" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'MainUnits' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MainUnits" IS NULL OR "MainUnits" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Accessories' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Accessories" IS NULL OR "Accessories" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'RelatedProducts' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "RelatedProducts" IS NULL OR "RelatedProducts" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'AdditionalImages' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "AdditionalImages" IS NULL OR "AdditionalImages" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Specs' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Specs" IS NULL OR "Specs" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'MagentoId' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "MagentoId" IS NULL OR "MagentoId" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Condition' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Condition" IS NULL OR "Condition" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ProductFamily' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ProductFamily" IS NULL OR "ProductFamily" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'CategoryId' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "CategoryId" IS NULL OR "CategoryId" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'Length' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Length" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'Width' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Width" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'Height' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Height" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'ShipLength' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ShipLength" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'ShipWidth' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ShipWidth" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'ShipHeight' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ShipHeight" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'PriceListDescription' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "PriceListDescription" IS NULL OR "PriceListDescription" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ClearanceCategory' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ClearanceCategory" IS NULL OR "ClearanceCategory" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'ClearanceFlag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ClearanceFlag" IS NULL OR "ClearanceFlag" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'RFQEnabled' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "RFQEnabled" IS NULL OR "RFQEnabled" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'IsNewStyle' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "IsNewStyle" IS NULL) AS n_missing FROM catalog
UNION ALL
SELECT 'GoogleId' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "GoogleId" IS NULL OR "GoogleId" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'GoogleProductCategory' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "GoogleProductCategory" IS NULL OR "GoogleProductCategory" IN ('', 'nan')) AS n_missing FROM catalog
UNION ALL
SELECT 'GoogleProductType' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "GoogleProductType" IS NULL OR "GoogleProductType" IN ('', 'nan')) AS n_missing FROM catalog
