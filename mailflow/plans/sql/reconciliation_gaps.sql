-- Per week: mails present in one log but absent from another, by base id.
WITH c AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         split_part(id_lotus, '-', 1) AS m
  FROM classifier_log WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador' AND id_lotus IS NOT NULL
), v AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         split_part(id_correo, '-', 1) AS m FROM validations WHERE id_correo IS NOT NULL
), t AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         split_part(id_correo, '-', 1) AS m FROM tickets WHERE id_correo IS NOT NULL
), weeks AS (SELECT week FROM c UNION SELECT week FROM v UNION SELECT week FROM t)
SELECT w.week,
  CAST((SELECT count(*) FROM (SELECT m FROM c WHERE c.week = w.week EXCEPT SELECT m FROM v WHERE v.week = w.week)) AS BIGINT) AS classified_not_validated,
  CAST((SELECT count(*) FROM (SELECT m FROM v WHERE v.week = w.week EXCEPT SELECT m FROM c WHERE c.week = w.week)) AS BIGINT) AS validated_not_classified,
  CAST((SELECT count(*) FROM (SELECT m FROM t WHERE t.week = w.week EXCEPT SELECT m FROM v WHERE v.week = w.week)) AS BIGINT) AS ticketed_not_validated,
  CAST((SELECT count(*) FROM (SELECT m FROM v WHERE v.week = w.week INTERSECT SELECT m FROM t WHERE t.week = w.week)) AS BIGINT) AS validated_and_ticketed
FROM weeks w
