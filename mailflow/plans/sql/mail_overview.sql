-- One row per (week, base id) stitching newest classification, newest validation, execution and ticket rollups.
WITH v AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, *
  FROM validations
), vf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST,
      validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM v) WHERE rn = 1
), ex AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         split_part(idu, '-', 1) AS exec_id
  FROM process_log WHERE entorno = 'PROD' AND contains(pagename, 'Contexto')
), er AS (
  SELECT vf.week, vf.id_correo, vf.automatismo, vf.segmento, vf.documento, vf.matricula_asesor,
         CASE WHEN ex.exec_id IS NOT NULL THEN vf.id_correo END AS idu_contexto,
         CASE WHEN ex.exec_id IS NOT NULL THEN 'SI' ELSE 'NO' END AS encontrados
  FROM vf LEFT JOIN ex ON vf.week = ex.week AND vf.id_correo = ex.exec_id
  WHERE vf.validado = 'VALIDADO' AND vf.automatismo IS NOT NULL AND vf.id_correo IS NOT NULL
)
, t AS (
  SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         split_part(id_correo, '-', 1) AS mail_id, *,
         (automatismo IS NULL OR trim(automatismo, ' '||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) = '' OR automatismo = '(blank)') AS blank
  FROM tickets
), t2 AS (
  SELECT *, bool_or(NOT blank) OVER (PARTITION BY week, mail_id) AS has_real FROM t
), tf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, mail_id, automatismo ORDER BY event_ts NULLS FIRST,
      id_correo NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST, documento NULLS FIRST,
      matricula_asesor NULLS FIRST) AS rn
    FROM t2 WHERE NOT (blank AND has_real)) WHERE rn = 1
), tr AS (
  SELECT week, mail_id AS id_correo, automatismo, event_ts, segmento, documento, matricula_asesor FROM tf
)
, c AS (
  SELECT * FROM (
    SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
           coalesce(split_part(id_lotus, '-', 1), '') AS mail_id, *,
           row_number() OVER (PARTITION BY CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE),
             coalesce(split_part(id_lotus, '-', 1), '') ORDER BY event_ts DESC NULLS LAST, id_lotus NULLS FIRST,
             event_ts NULLS FIRST, ingested_at NULLS FIRST, proyecto NULLS FIRST, log_type NULLS FIRST, cantidad NULLS FIRST,
             location NULLS FIRST, sublocation NULLS FIRST, subject NULLS FIRST, question NULLS FIRST,
             mail_to_agent NULLS FIRST) AS rk
    FROM classifier_log
    WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador' AND (cantidad IS NULL OR cantidad <> 0)) WHERE rk = 1
), vl AS (
  SELECT * FROM (
    SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
           coalesce(split_part(id_correo, '-', 1), '') AS mail_id, *,
           row_number() OVER (PARTITION BY CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE),
             coalesce(split_part(id_correo, '-', 1), '') ORDER BY event_ts DESC NULLS LAST, id_correo NULLS FIRST,
             event_ts NULLS FIRST, validado NULLS FIRST, automatismo NULLS FIRST, segmento NULLS FIRST,
             documento NULLS FIRST, matricula_asesor NULLS FIRST) AS rk
    FROM validations) WHERE rk = 1
), eo AS (
  SELECT week, split_part(id_correo, '-', 1) AS mail_id, count(*) AS ejecucion_rows,
         coalesce(string_agg(DISTINCT trim(encontrados), ' | ' ORDER BY trim(encontrados)), '') AS enc_set
  FROM er GROUP BY ALL
), eo2 AS (
  SELECT e.week, e.mail_id, e.ejecucion_rows,
         coalesce((SELECT string_agg(v, ' | ' ORDER BY p) FROM (
            SELECT trim(x.encontrados) AS v, min(x.id_correo || chr(1) || x.automatismo) AS p FROM er x
            WHERE x.week = e.week AND split_part(x.id_correo, '-', 1) = e.mail_id AND trim(x.encontrados) <> ''
            GROUP BY 1)), '') AS ejecucion_encontrados
  FROM eo e
), tk AS (
  SELECT t.week, t.id_correo AS mail_id, count(*) AS fichas_rows,
         coalesce((SELECT string_agg(v, ' | ' ORDER BY p) FROM (
            SELECT trim(y.automatismo) AS v, min(epoch_us(y.event_ts)) AS p FROM tr y
            WHERE y.week = t.week AND y.id_correo = t.id_correo AND trim(y.automatismo) <> '' GROUP BY 1)), '') AS fichas_automatismos,
         'SI' AS tiene_ficha
  FROM tr t GROUP BY ALL
), base AS (
  SELECT c.week, c.mail_id, c.event_ts AS ia_timestamp, c.location, c.sublocation,
         vl.validado, vl.automatismo, vl.segmento, vl.documento
  FROM c LEFT JOIN vl ON vl.week = c.week AND vl.mail_id = c.mail_id
), s1 AS (
  SELECT coalesce(base.week, eo2.week) AS week, coalesce(base.mail_id, eo2.mail_id) AS mail_id,
         base.* EXCLUDE (week, mail_id), eo2.ejecucion_encontrados, eo2.ejecucion_rows
  FROM base FULL JOIN eo2 ON eo2.week = base.week AND eo2.mail_id = base.mail_id
)
SELECT coalesce(s1.week, tk.week) AS week, coalesce(s1.mail_id, tk.mail_id) AS mail_id, ia_timestamp, location, sublocation,
       validado, automatismo, segmento, documento, ejecucion_encontrados, CAST(ejecucion_rows AS BIGINT) AS ejecucion_rows,
       CAST(fichas_rows AS BIGINT) AS fichas_rows, fichas_automatismos, tiene_ficha
FROM s1 FULL JOIN tk ON tk.week = s1.week AND tk.mail_id = s1.mail_id
