-- Per week: mails by automation, status label and segment label, observed combinations only.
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
SELECT week, automatismo, coalesce(validado, 'Sin Validado') AS validado_label,
       coalesce(segmento, 'Sin Segmento') AS segmento_label, CAST(count(*) AS BIGINT) AS n
FROM vf WHERE automatismo IS NOT NULL AND id_correo IS NOT NULL GROUP BY ALL
