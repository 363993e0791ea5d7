SELECT pi."ItemCode", pi."Title70", pi."Title100", pi."Title150", pi."Header", pi."Category1", pi."Category2", pi."Category3", pi."Features", pi."Description", pi."ImageUrl", pi."ProductUrl", pi."DatasheetUrl", pi."ManualUrl", pi."QuickstartUrl", pi."BrochureUrl", pi."VideoUrl", pi."Keywords", pi."MetaDescription", pi."MetaKeywords", pi."InformationSource", pi."PersonUpdated", pi."Components", pi."DateUpdated", pi."MainOrAccessory", pi."MainUnits", pi."Accessories", pi."RelatedProducts", pi."AdditionalImages", pi."Specs", g."MagentoId", g."Condition", g."ProductFamily", g."CategoryId", g."Length", g."Width", g."Height", g."ShipLength", g."ShipWidth", g."ShipHeight", g."PriceListDescription", g."ClearanceCategory", g."ClearanceFlag", g."RFQEnabled", pl."IsNewStyle", go."GoogleId", go."GoogleProductCategory", go."GoogleProductType" FROM content_general g LEFT JOIN product_line pl ON g."ProductLine" = pl."ProductLine" LEFT JOIN content_google go ON g."ItemCode" = go."ItemCode" LEFT JOIN product_info pi ON g."ItemCode" = pi."ItemCode"
