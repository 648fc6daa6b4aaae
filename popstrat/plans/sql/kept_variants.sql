SELECT DISTINCT model_id, variant_hash FROM saved_variant_lists a
WHERE list_name = 'all'
  AND NOT EXISTS (SELECT 1 FROM saved_variant_lists m
                  WHERE m.list_name = 'missing' AND m.model_id = a.model_id AND m.variant_hash = a.variant_hash)
