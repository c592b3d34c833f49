SELECT DISTINCT p.* FROM retention_policies p
WHERE p.effective_from = (SELECT max(effective_from) FROM retention_policies q WHERE q.source_entity = p.source_entity AND q.effective_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
