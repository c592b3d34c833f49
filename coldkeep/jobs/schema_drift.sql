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
),
images AS (
  SELECT json_extract(j, '$.Item') AS img FROM parsed WHERE is_object AND has_item
  UNION ALL SELECT json_extract(j, '$.NewImage') FROM parsed WHERE is_object AND has_new
  UNION ALL SELECT json_extract(j, '$.OldImage') FROM parsed WHERE is_object AND has_old
), attrs AS (
  SELECT e.key AS attribute, json_keys(e.value)[1] AS tag FROM (SELECT unnest(map_entries(CAST(img AS MAP(VARCHAR, JSON)))) AS e FROM images)
), contract(attribute, tag, required) AS (
  VALUES ('order_id', 'S', true), ('created_at', 'S', true), ('updated_at', 'S', true), ('customer_id', 'S', true),
         ('status', 'S', true), ('amount', 'N', true), ('currency', 'S', true), ('closed_at', 'S', false)
)
SELECT a.attribute, a.tag, CASE WHEN a.attribute IN (SELECT attribute FROM contract) THEN 'retyped' ELSE 'added' END AS change, count(*) AS rows
FROM attrs a WHERE NOT EXISTS (SELECT 1 FROM contract c WHERE c.attribute = a.attribute AND c.tag IS NOT DISTINCT FROM a.tag)
GROUP BY a.attribute, a.tag
UNION ALL
SELECT c.attribute, NULL, 'missing', count(*) FROM contract c, images i WHERE c.required AND NOT list_contains(json_keys(i.img), c.attribute)
GROUP BY c.attribute
