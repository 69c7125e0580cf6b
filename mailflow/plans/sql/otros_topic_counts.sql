-- Per week and topic label: 'otros' subtopic classification rows with an id.
WITH c AS (
  SELECT *, lower(regexp_replace(strip_accents(sublocation), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) AS category
  FROM classifier_log WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador'
)
SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
       CASE WHEN location IS NULL OR regexp_replace(location, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') = '' THEN '(blank)'
            ELSE substr(regexp_replace(location, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) END AS location_label,
       CAST(count(id_lotus) AS BIGINT) AS count_id_lotus
FROM c WHERE category = 'otros' GROUP BY ALL
