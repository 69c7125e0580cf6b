-- Assistant classification rows whose folded subtopic is 'categoria no contemplada' or 'otros', with sanitised text.
WITH c AS (
  SELECT *, lower(regexp_replace(strip_accents(sublocation), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) AS category
  FROM classifier_log WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador'
)
SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, category, id_lotus, event_ts,
       substr(regexp_replace(location, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) AS location,
       substr(regexp_replace(sublocation, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) AS sublocation,
       substr(regexp_replace(subject, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) AS subject,
       substr(regexp_replace(question, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) AS question,
       substr(regexp_replace(mail_to_agent, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), 1, 32767) AS mail_to_agent
FROM c WHERE category IN ('categoria no contemplada', 'otros')
