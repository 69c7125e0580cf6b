-- Per (week, id): first assistant classification joined to the first robot result of the same raw id.
WITH c AS (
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
), p AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM process_log
  WHERE pagename = 'Robot' AND entorno = 'PROD' AND origen IN ('BUZON_EMPRESAS', 'BUZON_PYMES') AND length(idu) < 20
), pf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, idu ORDER BY event_ts NULLS FIRST, event_id NULLS FIRST,
      ingested_at NULLS FIRST, entorno NULLS FIRST, origen NULLS FIRST, pagename NULLS FIRST, queuename NULLS FIRST,
      documento NULLS FIRST, matricula_asesor NULLS FIRST, status NULLS FIRST) AS rn
    FROM p) WHERE rn = 1
), tj AS (
  SELECT cf.week, cf.id_lotus,
         CASE WHEN contains(cf.location, 'Categoría no contemplada') THEN 'Categoría no contemplada' ELSE cf.location END AS location,
         CASE WHEN contains(cf.sublocation, 'Duplicado de factura') THEN 'Duplicado de factura' ELSE cf.sublocation END AS sublocation,
         pf.documento, pf.status
  FROM cf JOIN pf ON cf.week = pf.week AND cf.id_lotus = pf.idu
)
SELECT * FROM tj
