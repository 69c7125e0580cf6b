-- Weekly review budget of 150 over strata by weighted largest remainder, capped and refilled.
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
, rw AS (SELECT scope, lower(regexp_replace(strip_accents(name), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k, max(value) AS v FROM review_weights WHERE value IS NOT NULL GROUP BY ALL),
strata AS (
  SELECT week, automatismo_label, segmento_label, count(*) AS population FROM pool GROUP BY ALL
), sw AS (
  SELECT s.*, greatest(0.0,
         coalesce((SELECT max(value) FROM review_weights WHERE scope = 'default' AND value IS NOT NULL), 1.0)
         * coalesce((SELECT v FROM rw WHERE scope = 'automatismo' AND k = lower(regexp_replace(strip_accents(s.automatismo_label), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), 1.0)
         * coalesce((SELECT v FROM rw WHERE scope = 'segmento' AND k = lower(regexp_replace(strip_accents(s.segmento_label), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), 1.0)
         * coalesce((SELECT v FROM rw WHERE scope = 'pair'
                      AND k = lower(regexp_replace(strip_accents(s.automatismo_label), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) || '||' || lower(regexp_replace(strip_accents(s.segmento_label), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), 1.0)) AS weight
  FROM strata s
)
, qin AS (SELECT week, automatismo_label, segmento_label, population AS n, population * weight AS e0, weight, 150 AS b FROM sw)
, q_a AS (
  SELECT *, CASE WHEN sum(e0) OVER (PARTITION BY week) > 0 THEN e0 ELSE CAST(n AS DOUBLE) END AS e,
         count(*) OVER (PARTITION BY week) AS cells
  FROM qin
), q_b AS (
  SELECT *, CASE WHEN b >= cells THEN 1 ELSE 0 END AS base, sum(e) OVER (PARTITION BY week) AS se FROM q_a
), q_c AS (
  SELECT *, (b - base * cells) * (e / se) AS x FROM q_b
), q_d AS (
  SELECT *, CAST(floor(x) AS BIGINT) AS fl FROM q_c
), q_e AS (
  SELECT *, (b - base * cells) - sum(fl) OVER (PARTITION BY week) AS lft,
         row_number() OVER (PARTITION BY week ORDER BY x - fl DESC, automatismo_label, segmento_label) AS fr
  FROM q_d
), q_f AS (
  SELECT *, base + fl + CASE WHEN fr <= lft THEN 1 ELSE 0 END AS k0 FROM q_e
), q_g AS (
  SELECT *, least(k0, n) AS k1, sum(k0 - least(k0, n)) OVER (PARTITION BY week) AS deficit, n - least(k0, n) AS spare
  FROM q_f
), q AS (
  SELECT *, CASE WHEN b <= 0 THEN 0 ELSE k1 + greatest(0, least(spare, deficit - coalesce(sum(spare) OVER (
           PARTITION BY week ORDER BY e DESC, automatismo_label, segmento_label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) END AS k
  FROM q_g
)
SELECT week, automatismo_label AS automatismo, segmento_label AS segmento, CAST(n AS BIGINT) AS population, weight,
       CAST(k AS BIGINT) AS k FROM q
