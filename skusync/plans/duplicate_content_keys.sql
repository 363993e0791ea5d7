SELECT "ItemCode", count(*) AS n_rows, count(DISTINCT ("ItemCode", "Title70", "Title100", "Title150", "Header", "Category1", "Category2", "Category3", "Features", "Description", "ImageUrl", "ProductUrl", "DatasheetUrl", "ManualUrl", "QuickstartUrl", "BrochureUrl", "VideoUrl", "Keywords", "MetaDescription", "MetaKeywords", "InformationSource", "PersonUpdated", "Components", "DateUpdated", "MainOrAccessory", "MainUnits", "Accessories", "RelatedProducts", "AdditionalImages", "Specs")) AS n_distinct FROM product_info WHERE "ItemCode" IS NOT NULL GROUP BY 1 HAVING count(*) > 1
