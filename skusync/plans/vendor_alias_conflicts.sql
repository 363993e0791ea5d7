WITH iv AS (SELECT rtrim("ItemCode", ' ') AS "ItemCode", rtrim("VendorNo", ' ') AS "VendorNo", rtrim("VendorAliasItemNo", ' ') AS "VendorAliasItemNo" FROM item_vendor)
SELECT "VendorNo", "VendorAliasItemNo", count(DISTINCT "ItemCode") AS n_items FROM iv WHERE "VendorAliasItemNo" IS NOT NULL AND "VendorAliasItemNo" <> '' GROUP BY 1, 2 HAVING count(DISTINCT "ItemCode") >= 2
