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
failed AS (SELECT * FROM p WHERE status_code < 200 OR status_code > 299)
SELECT response_id, run_id, phase, identifier, status_code, message FROM failed
