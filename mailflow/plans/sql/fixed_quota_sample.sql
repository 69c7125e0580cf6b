-- The fixed quota of no-action mails per week with a review pool, spread over days and drawn by seeded MD5 order.
WITH v AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, * FROM validations
), vf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST,
      validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM v) WHERE rn = 1 AND id_correo IS NOT NULL
), c AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, id_lotus, event_ts FROM classifier_log
  WHERE log_type = 'Clasificador' AND id_lotus IS NOT NULL
    AND (lower(regexp_replace(strip_accents(location), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'accion no requerida' OR lower(regexp_replace(strip_accents(sublocation), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'accion no requerida')
    AND NOT (question IS NULL OR lower(regexp_replace(strip_accents(question), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan')) AND NOT (mail_to_agent IS NULL OR lower(regexp_replace(strip_accents(mail_to_agent), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan'))
), cands AS (
  SELECT c.week, c.id_lotus, c.event_ts, vf.documento,
         CASE WHEN vf.segmento IS NULL OR vf.segmento = '' THEN '-' ELSE vf.segmento END AS segmento, vf.matricula_asesor
  FROM c LEFT JOIN vf ON vf.week = c.week AND vf.id_correo = c.id_lotus
),
rv AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM validations
), rvf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST,
      validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM rv) WHERE rn = 1
), rc AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM classifier_log
  WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador' AND (cantidad IS NULL OR cantidad <> 0)
    AND id_lotus IS NOT NULL
), rcf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_lotus ORDER BY event_ts NULLS FIRST,
      ingested_at NULLS FIRST, proyecto NULLS FIRST, log_type NULLS FIRST, cantidad NULLS FIRST,
      location NULLS FIRST, sublocation NULLS FIRST, subject NULLS FIRST, question NULLS FIRST,
      mail_to_agent NULLS FIRST) AS rn
    FROM rc) WHERE rn = 1
), j AS (
  SELECT vf.week, vf.id_correo, vf.event_ts, vf.validado, vf.automatismo, vf.segmento, vf.documento,
         vf.matricula_asesor, cf.id_lotus, cf.event_ts AS ia_timestamp, cf.location, cf.sublocation,
         cf.subject, cf.question, cf.mail_to_agent,
         CASE WHEN json_valid(cf.mail_to_agent) AND json_type(cf.mail_to_agent) = 'OBJECT'
              THEN json_extract(cf.mail_to_agent, '$.Parametros') END AS params
  FROM rvf vf LEFT JOIN rcf cf ON vf.week = cf.week AND vf.id_correo = cf.id_lotus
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

, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_lotus ORDER BY event_ts, documento NULLS FIRST,
             segmento NULLS FIRST, matricula_asesor NULLS FIRST) AS rn
    FROM cands WHERE week IN (SELECT week FROM pool)) WHERE rn = 1
), quota AS (
  SELECT least(coalesce(max(value) FILTER (WHERE scope = 'fixed' AND name = 'Accion no requerida'), 0), 150) AS q
  FROM review_weights
), din AS (
  SELECT week, CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS n, CAST(count(*) AS DOUBLE) AS e0,
         (SELECT q FROM quota) AS b
  FROM firsts GROUP BY ALL
)
, dq_a AS (
  SELECT *, CASE WHEN sum(e0) OVER (PARTITION BY week) > 0 THEN e0 ELSE CAST(n AS DOUBLE) END AS e,
         count(*) OVER (PARTITION BY week) AS cells
  FROM din
), dq_b AS (
  SELECT *, CASE WHEN b >= cells THEN 1 ELSE 0 END AS base, sum(e) OVER (PARTITION BY week) AS se FROM dq_a
), dq_c AS (
  SELECT *, (b - base * cells) * (e / se) AS x FROM dq_b
), dq_d AS (
  SELECT *, CAST(floor(x) AS BIGINT) AS fl FROM dq_c
), dq_e AS (
  SELECT *, (b - base * cells) - sum(fl) OVER (PARTITION BY week) AS lft,
         row_number() OVER (PARTITION BY week ORDER BY x - fl DESC, day) AS fr
  FROM dq_d
), dq_f AS (
  SELECT *, base + fl + CASE WHEN fr <= lft THEN 1 ELSE 0 END AS k0 FROM dq_e
), dq_g AS (
  SELECT *, least(k0, n) AS k1, sum(k0 - least(k0, n)) OVER (PARTITION BY week) AS deficit, n - least(k0, n) AS spare
  FROM dq_f
), dq AS (
  SELECT *, CASE WHEN b <= 0 THEN 0 ELSE k1 + greatest(0, least(spare, deficit - coalesce(sum(spare) OVER (
           PARTITION BY week ORDER BY e DESC, day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) END AS k
  FROM dq_g
)

, seeds AS (
  SELECT *, CAST('0x' || substr(md5(CAST(CAST('0x' || substr(md5('42|' || strftime(week, '%Y-%m-%d')
           || '|Accion no requerida|fixed'), 1, 8) AS BIGINT) AS VARCHAR) || '|' || strftime(week, '%Y-%m-%d')
           || '|Accion no requerida|fixed|' || strftime(day, '%Y-%m-%d')), 1, 8) AS BIGINT) AS day_seed
  FROM dq WHERE k > 0
), ranked AS (
  SELECT f.week, f.id_lotus, s.day, f.segmento, f.documento, s.k,
         row_number() OVER (PARTITION BY f.week, s.day ORDER BY md5(CAST(s.day_seed AS VARCHAR) || '|' || f.id_lotus), f.id_lotus) AS rk
  FROM firsts f JOIN seeds s ON s.week = f.week AND s.day = CAST(timezone('UTC', f.event_ts) AS DATE)
)
SELECT week, id_lotus, day, segmento, documento FROM ranked WHERE rk <= k
