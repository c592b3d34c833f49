WITH order_rows AS (
WITH hot_cold AS (
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'hot' AS origin FROM purchase_orders
  UNION ALL
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'cold' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, archive_batch_id DESC NULLS LAST, amount DESC NULLS LAST,
                                 customer_id DESC, status DESC, currency DESC, created_at_utc DESC, closed_at_utc DESC, year DESC, month DESC, day DESC) AS rn
    FROM order_archive WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)) WHERE rn = 1
) SELECT * FROM hot_cold
), items AS (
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
), documents AS (
WITH docs AS (SELECT collection, dumped_at, doc, CAST(doc AS JSON) AS j FROM doc_dumps WHERE json_valid(doc)), norm AS (
  SELECT collection, dumped_at, doc, json_extract_string(j, '$._id."$oid"') AS doc_id, json_extract_string(j, '$.customerId') AS customer_id,
    json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.channel') AS channel,
    coalesce(make_timestamptz(try_cast(json_extract_string(j, '$.createdAt."$date"."$numberLong"') AS BIGINT) * 1000), CASE WHEN regexp_matches(j->>'$.createdAt."$date"', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(j->>'$.createdAt."$date"', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN j->>'$.createdAt."$date"' ELSE j->>'$.createdAt."$date"' || '+00' END AS TIMESTAMPTZ) END) AS created_at, coalesce(make_timestamptz(try_cast(json_extract_string(j, '$.closedAt."$date"."$numberLong"') AS BIGINT) * 1000), CASE WHEN regexp_matches(j->>'$.closedAt."$date"', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(j->>'$.closedAt."$date"', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN j->>'$.closedAt."$date"' ELSE j->>'$.closedAt."$date"' || '+00' END AS TIMESTAMPTZ) END) AS closed_at,
    coalesce(coalesce(try_cast(json_extract_string(j, '$.total."$numberDecimal"') AS DECIMAL(18,2)), CASE WHEN json_type(j, '$.total') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(json_extract_string(j, '$.total') AS DECIMAL(18,2)) END), coalesce(try_cast(json_extract_string(j, '$.amount."$numberDecimal"') AS DECIMAL(18,2)), CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(json_extract_string(j, '$.amount') AS DECIMAL(18,2)) END)) AS amount, coalesce(try_cast(json_extract_string(j, '$.schemaVersion."$numberInt"') AS INTEGER), 1) AS schema_version,
    CAST(coalesce(json_array_length(j, '$.lines'), 0) AS INTEGER) AS line_count,
    CAST(coalesce((SELECT sum(coalesce(try_cast(json_extract_string(x, '$.qty."$numberInt"') AS BIGINT), 0))
                   FROM (SELECT unnest(CAST(json_extract(j, '$.lines') AS JSON[])) AS x)), 0) AS BIGINT) AS line_units,
    json_exists(j, '$.attachment."$binary"') AS has_attachment
  FROM docs WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$._id."$oid"') IS NOT NULL
)
SELECT collection, doc_id, dumped_at, customer_id, status, channel, created_at, closed_at, amount, schema_version, line_count, line_units, has_attachment, doc,
  strftime(coalesce(closed_at, created_at), '%Y') AS year, strftime(coalesce(closed_at, created_at), '%m') AS month, strftime(coalesce(closed_at, created_at), '%d') AS day
FROM norm WHERE coalesce(closed_at, created_at) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection, doc_id ORDER BY dumped_at DESC NULLS LAST, created_at DESC NULLS LAST, amount DESC NULLS LAST, doc DESC) = 1
), records AS (
  SELECT 'orders' AS source_entity, order_id AS record_id, created_at_utc AS created_at, closed_at_utc AS closed_at FROM order_rows
  UNION ALL SELECT 'kv_orders', order_id, created_at, closed_at FROM items
  UNION ALL SELECT collection, doc_id, created_at, closed_at FROM documents
), versions AS (
  SELECT *, lead(effective_from) OVER w AS until, row_number() OVER w AS number
  FROM (SELECT DISTINCT ON (source_entity, effective_from) * FROM retention_policies) WINDOW w AS (PARTITION BY source_entity ORDER BY effective_from)
)
SELECT r.source_entity, record_id, created_at, closed_at, effective_from AS policy_from,
  closed_at + to_days(hot_retention_days) AS archive_due_at, closed_at + to_days(hot_retention_days + grace_period_days) AS purge_due_at,
  closed_at + to_years(archive_retention_years) AS expires_at
FROM records r LEFT JOIN versions v ON r.source_entity = v.source_entity AND (number = 1 OR closed_at >= effective_from) AND (until IS NULL OR closed_at < until)
WHERE closed_at IS NOT NULL
