SELECT customer_id,
  substring(trim(full_name), 1, 1) || regexp_replace(substring(trim(full_name), 2), '\S', '*', 'g') AS full_name_masked,
  sha256('k-2026' || lower(trim(email))) AS email_token, country, created_at_utc
FROM shoppers
