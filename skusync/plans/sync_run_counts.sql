WITH recs AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS j FROM pim_responses),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM recs),
p AS (
  SELECT response_id, run_id, phase, batch_no, received_at, body AS raw, transport_error,
         j IS NOT NULL AS json_valid,
         obj IS NOT NULL AS parsed,
         CASE WHEN json_type(obj, '$.identifier') = 'VARCHAR' THEN json_extract_string(obj, '$.identifier') END AS identifier,
         CASE WHEN json_type(obj, '$.status_code') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(obj, '$.status_code') AS INTEGER) END AS status_code,
         CASE WHEN json_type(obj, '$.message') = 'VARCHAR' THEN json_extract_string(obj, '$.message') END AS message
  FROM o),
failed AS (SELECT * FROM p WHERE status_code < 200 OR status_code > 299),
fp AS (SELECT * FROM failed WHERE phase = 'products'),
fa AS (SELECT * FROM failed WHERE phase = 'associations'),
report AS (
  SELECT coalesce(fp.run_id, fa.run_id) AS run_id, coalesce(fp.identifier, fa.identifier) AS identifier,
         fp.status_code AS status_code_data_sync_error, fp.message AS message_data_sync_error,
         fa.status_code AS status_code_associations_sync_error, fa.message AS message_associations_sync_error
  FROM fp FULL OUTER JOIN fa ON fp.run_id = fa.run_id AND fp.identifier = fa.identifier)
SELECT s.run_id,
  (SELECT count(*) FROM p WHERE p.run_id = s.run_id AND phase = 'products') AS n_product_records,
  (SELECT count(*) FROM p WHERE p.run_id = s.run_id AND phase = 'associations') AS n_association_records,
  (SELECT count(*) FROM failed f WHERE f.run_id = s.run_id AND phase = 'products') AS n_product_failed,
  (SELECT count(*) FROM failed f WHERE f.run_id = s.run_id AND phase = 'associations') AS n_association_failed,
  (SELECT count(*) FROM p WHERE p.run_id = s.run_id AND transport_error IS NOT NULL) AS n_transport_errors,
  (SELECT count(*) FROM p WHERE p.run_id = s.run_id AND (raw IS NULL OR NOT json_valid)) AS n_unparsed,
  (SELECT count(*) FROM report r WHERE r.run_id = s.run_id) AS n_report_rows
FROM sync_runs s
