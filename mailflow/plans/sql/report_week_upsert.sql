-- The stored validation report after two overlapping incremental runs equals the report over the whole input.
WITH v AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM validations
), vf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST,
      validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM v) WHERE rn = 1
), c AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM classifier_log
  WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador' AND (cantidad IS NULL OR cantidad <> 0)
    AND id_lotus IS NOT NULL
), cf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_lotus ORDER BY event_ts NULLS FIRST,
      ingested_at NULLS FIRST, proyecto NULLS FIRST, log_type NULLS FIRST, cantidad NULLS FIRST,
      location NULLS FIRST, sublocation NULLS FIRST, subject NULLS FIRST, question NULLS FIRST,
      mail_to_agent NULLS FIRST) AS rn
    FROM c) WHERE rn = 1
), j AS (
  SELECT vf.week, vf.id_correo, vf.validado, vf.automatismo, cf.mail_to_agent,
         CASE WHEN json_valid(cf.mail_to_agent) AND json_type(cf.mail_to_agent) = 'OBJECT'
              THEN json_extract(cf.mail_to_agent, '$.Parametros') END AS params
  FROM vf LEFT JOIN cf ON vf.week = cf.week AND vf.id_correo = cf.id_lotus
)
SELECT week, id_correo, validado, automatismo,
       coalesce(contains(automatismo, 'Apertura'), false)
       AND coalesce(json_type(params) = 'OBJECT' AND (
         coalesce(CAST(json_extract(params, '$."PERSONA CONTACTO"') AS VARCHAR), 'null') IN ('null', '""', 'false', '[]', '{}')
         OR (json_type(params, '$."PERSONA CONTACTO"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND TRY_CAST(json_extract(params, '$."PERSONA CONTACTO"') AS DOUBLE) = 0)
         OR coalesce(CAST(json_extract(params, '$."TELEFONO CONTACTO"') AS VARCHAR), 'null') IN ('null', '""', 'false', '[]', '{}')
         OR (json_type(params, '$."TELEFONO CONTACTO"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND TRY_CAST(json_extract(params, '$."TELEFONO CONTACTO"') AS DOUBLE) = 0)), false) AS faltan_datos
FROM j
