-- Weekly no-action classifier mails with both required fields, backfilled from the week's first validation.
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
)
SELECT * FROM cands
