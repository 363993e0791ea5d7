SELECT "ItemCode", CASE WHEN strpos("GoogleProductCategory", ' >') > 0 THEN substr("GoogleProductCategory", 1, strpos("GoogleProductCategory", ' >') - 1) ELSE "GoogleProductCategory" END AS top_category FROM content_google
