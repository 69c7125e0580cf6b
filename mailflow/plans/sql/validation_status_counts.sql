-- Per week: frequency of each exact validation status among validated-log mails; null is 'Sin Validado'.
WITH v AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM validations
), vf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST,
      validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM v) WHERE rn = 1
)
SELECT week, coalesce(validado, 'Sin Validado') AS validado_label, CAST(count(*) AS BIGINT) AS n
FROM vf GROUP BY ALL
