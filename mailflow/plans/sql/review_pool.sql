-- Weekly non-validated validated-log mails with both required fields, with stratum labels.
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
  SELECT vf.week, vf.id_correo, vf.event_ts, vf.validado, vf.automatismo, vf.segmento, vf.documento,
         vf.matricula_asesor, cf.id_lotus, cf.event_ts AS ia_timestamp, cf.location, cf.sublocation,
         cf.subject, cf.question, cf.mail_to_agent,
         CASE WHEN json_valid(cf.mail_to_agent) AND json_type(cf.mail_to_agent) = 'OBJECT'
              THEN json_extract(cf.mail_to_agent, '$.Parametros') END AS params
  FROM vf LEFT JOIN cf ON vf.week = cf.week AND vf.id_correo = cf.id_lotus
)

, pool AS (
  SELECT week, id_correo, event_ts,
         CASE WHEN automatismo IS NULL OR automatismo = '' THEN '(blank)' ELSE automatismo END AS automatismo_label,
         CASE WHEN segmento IS NULL OR segmento = '' THEN '(blank)' ELSE segmento END AS segmento_label,
         CAST(timezone('UTC', event_ts) AS DATE) AS day
  FROM j
  WHERE (validado IS NULL OR validado <> 'VALIDADO') AND id_correo IS NOT NULL
    AND NOT (question IS NULL OR lower(regexp_replace(strip_accents(question), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan')) AND NOT (mail_to_agent IS NULL OR lower(regexp_replace(strip_accents(mail_to_agent), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan'))
)
SELECT week, id_correo, automatismo_label, segmento_label, event_ts FROM pool
