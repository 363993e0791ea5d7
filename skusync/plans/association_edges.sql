WITH edges AS (
  SELECT "ItemCode", kind, CAST(pos AS INTEGER) AS position, target FROM (
    SELECT "ItemCode", kind, generate_subscripts(parts, 1) AS pos, unnest(parts) AS target FROM (
      SELECT "ItemCode", kind, string_split(replace(lst, '|', ','), ',') AS parts FROM (
        SELECT DISTINCT * FROM product_info WHERE "ItemCode" IS NOT NULL) d,
        LATERAL (VALUES ('related', "RelatedProducts"), ('accessory', "Accessories"), ('mainUnit', "MainUnits")) v(kind, lst)
      WHERE lst IS NOT NULL AND lst NOT IN ('', 'nan'))))
SELECT * FROM edges
