-- Exact distinct base ids and all rows per source log and week.
WITH r AS (
  SELECT 'classifier' AS source, event_ts, id_lotus AS id FROM classifier_log
  UNION ALL SELECT 'validations', event_ts, id_correo FROM validations
  UNION ALL SELECT 'tickets', event_ts, id_correo FROM tickets
  UNION ALL SELECT 'process', event_ts, idu FROM process_log WHERE entorno = 'PROD'
)
SELECT source, CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
       CAST(count(DISTINCT split_part(id, '-', 1)) AS BIGINT) AS mails, CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY ALL
