-- Per week: validated-log mails (earliest row per raw id) and those whose status is not exactly VALIDADO.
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
SELECT week, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE validado IS NULL OR validado <> 'VALIDADO') AS BIGINT) AS not_validated
FROM vf GROUP BY week
