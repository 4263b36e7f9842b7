-- Current version of every object under 'landing/'.
SELECT object_key, version_id, size_bytes, last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) AS rn
  FROM landing_objects WHERE starts_with(object_key, 'landing/')) WHERE rn = 1
