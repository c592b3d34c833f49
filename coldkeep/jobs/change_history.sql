WITH parsed AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    coalesce(json_type(j, '$.Item') = 'OBJECT', false) AS has_item,
    coalesce(json_type(j, '$.NewImage') = 'OBJECT', false) AS has_new,
    coalesce(json_type(j, '$.OldImage') = 'OBJECT', false) AS has_old
  FROM (SELECT l.*, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j FROM (SELECT DISTINCT ON (export_id, file_key, line_no) * FROM kv_export_lines) l)
), imaged AS (
  SELECT *,
    CASE WHEN has_item THEN json_extract(j, '$.Item') WHEN has_new THEN json_extract(j, '$.NewImage')
         WHEN has_old THEN json_extract(j, '$.OldImage') END AS img,
    CASE WHEN has_item THEN 'snapshot' WHEN has_new AND has_old THEN 'update' WHEN has_new THEN 'insert' WHEN has_old THEN 'delete' END AS operation
  FROM parsed
), history AS (
  SELECT export_id, file_key, line_no, operation, img->>'$.order_id.S' AS order_id, CASE WHEN regexp_matches(img->>'$.created_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.created_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.created_at.S' ELSE img->>'$.created_at.S' || '+00' END AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN has_old THEN json_extract(j, '$.OldImage')->>'$.status.S' END AS old_status,
    CASE WHEN operation <> 'delete' THEN img->>'$.status.S' END AS new_status,
    CASE WHEN operation = 'delete' THEN export_to ELSE CASE WHEN regexp_matches(img->>'$.updated_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.updated_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.updated_at.S' ELSE img->>'$.updated_at.S' || '+00' END AS TIMESTAMPTZ) END END AS change_time,
    export_to, img
  FROM imaged WHERE is_object AND img IS NOT NULL
)
SELECT export_id, file_key, line_no, operation, order_id, created_at, old_status, new_status, change_time FROM history
