WITH parsed AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    coalesce(json_type(j, '$.Item') = 'OBJECT', false) AS has_item,
    coalesce(json_type(j, '$.NewImage') = 'OBJECT', false) AS has_new,
    coalesce(json_type(j, '$.OldImage') = 'OBJECT', false) AS has_old
  FROM (SELECT l.*, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j FROM kv_export_lines l)
), imaged AS (
  SELECT *,
    CASE WHEN has_item THEN json_extract(j, '$.Item') WHEN has_new THEN json_extract(j, '$.NewImage')
         WHEN has_old THEN json_extract(j, '$.OldImage') END AS img,
    CASE WHEN has_item THEN 'snapshot' WHEN has_new AND has_old THEN 'update' WHEN has_new THEN 'insert' WHEN has_old THEN 'delete' END AS operation
  FROM parsed
),
good AS (SELECT export_to, file_key, line_no, img->>'$.order_id.S' AS order_id, CASE WHEN regexp_matches(img->>'$.created_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.created_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.created_at.S' ELSE img->>'$.created_at.S' || '+00' END AS TIMESTAMPTZ) END AS created_at, CASE WHEN regexp_matches(img->>'$.updated_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.updated_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.updated_at.S' ELSE img->>'$.updated_at.S' || '+00' END AS TIMESTAMPTZ) END AS updated_at, CASE WHEN regexp_matches(img->>'$.closed_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.closed_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.closed_at.S' ELSE img->>'$.closed_at.S' || '+00' END AS TIMESTAMPTZ) END AS closed_at, img->>'$.customer_id.S' AS customer_id, img->>'$.status.S' AS status, CASE WHEN try_cast(try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) AS DECIMAL(18,2)) = try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) THEN try_cast(try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) AS DECIMAL(18,2)) END AS amount, img->>'$.currency.S' AS currency FROM (SELECT *, CASE WHEN NOT is_object THEN 'malformed_json'
       WHEN img IS NULL THEN 'no_image'
       WHEN img->>'$.order_id.S' IS NULL OR (CASE WHEN regexp_matches(img->>'$.created_at.S', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(img->>'$.created_at.S', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN img->>'$.created_at.S' ELSE img->>'$.created_at.S' || '+00' END AS TIMESTAMPTZ) END) IS NULL THEN 'missing_key'
       WHEN operation <> 'delete' AND json_exists(img, '$.amount') AND (CASE WHEN try_cast(try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) AS DECIMAL(18,2)) = try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) THEN try_cast(try_cast(img->>'$.amount.N' AS DECIMAL(38,18)) AS DECIMAL(18,2)) END) IS NULL THEN 'bad_amount' END AS reason FROM imaged) WHERE reason IS NULL AND operation <> 'delete'),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, created_at ORDER BY updated_at DESC NULLS LAST, export_to DESC NULLS LAST,
                                                       file_key DESC, line_no DESC) AS rn FROM good) WHERE rn = 1)
SELECT order_id, created_at, updated_at, closed_at, customer_id, status, amount, currency,
  strftime(coalesce(closed_at, created_at) AT TIME ZONE 'UTC', '%Y') AS year, strftime(coalesce(closed_at, created_at) AT TIME ZONE 'UTC', '%m') AS month,
  strftime(coalesce(closed_at, created_at) AT TIME ZONE 'UTC', '%d') AS day
FROM win
