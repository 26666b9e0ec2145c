SELECT sender_key, count(DISTINCT sender_name) AS raw_variants, count(*) AS alert_rows FROM (
  SELECT a.sender_name AS sender_name,
         lower(trim(regexp_replace(nfc_normalize(a.sender_name), '\s+', ' ', 'g'))) AS sender_key
  FROM (SELECT unnest(o.alerts) AS a FROM observations o) WHERE a.sender_name IS NOT NULL)
GROUP BY sender_key
