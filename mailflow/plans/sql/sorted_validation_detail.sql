-- Display position per week: automation ascending, newest first, then id; nulls last throughout.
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
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY automatismo ASC NULLS LAST,
         event_ts DESC NULLS LAST, id_correo ASC NULLS LAST) AS BIGINT) AS position,
       id_correo, automatismo, event_ts
FROM vf
