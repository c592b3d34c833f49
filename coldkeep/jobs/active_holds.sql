SELECT upper(trim(customer_id)) AS customer_id, bool_or(source_entity IS NULL) AS all_entities,
  coalesce(list_sort(list_distinct(list(source_entity) FILTER (WHERE source_entity IS NOT NULL))), []) AS entities,
  count(DISTINCT hold_id) AS hold_count, min(placed_at) AS earliest_placed_at
FROM legal_holds WHERE (placed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND (released_at IS NULL OR released_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')) GROUP BY 1
