-- Per classification row: the agent JSON is an object whose Parametros object lacks a contact person or phone.
WITH c AS (
  SELECT id_lotus, event_ts,
         CASE WHEN json_valid(mail_to_agent) AND json_type(mail_to_agent) = 'OBJECT'
              THEN json_extract(mail_to_agent, '$.Parametros') END AS params
  FROM classifier_log WHERE id_lotus IS NOT NULL AND log_type = 'Clasificador'
)
SELECT id_lotus, event_ts,
       coalesce(json_type(params) = 'OBJECT' AND (
         coalesce(CAST(json_extract(params, '$."PERSONA CONTACTO"') AS VARCHAR), 'null') IN ('null', '""', 'false', '[]', '{}')
         OR (json_type(params, '$."PERSONA CONTACTO"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND TRY_CAST(json_extract(params, '$."PERSONA CONTACTO"') AS DOUBLE) = 0)
         OR coalesce(CAST(json_extract(params, '$."TELEFONO CONTACTO"') AS VARCHAR), 'null') IN ('null', '""', 'false', '[]', '{}')
         OR (json_type(params, '$."TELEFONO CONTACTO"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND TRY_CAST(json_extract(params, '$."TELEFONO CONTACTO"') AS DOUBLE) = 0)), false) AS gap
FROM c
