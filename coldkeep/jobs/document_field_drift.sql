WITH docs AS (SELECT collection, dumped_at, CAST(doc AS JSON) AS j FROM doc_dumps WHERE json_valid(doc)), f AS (
  SELECT collection, coalesce(try_cast(json_extract_string(j, '$.schemaVersion."$numberInt"') AS INTEGER), 1) AS schema_version, unnest(json_keys(j)) AS field, j FROM docs WHERE json_type(j) = 'OBJECT'
)
SELECT collection, schema_version, field,
  CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS documents
FROM f GROUP BY ALL
