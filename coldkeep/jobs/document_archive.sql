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
