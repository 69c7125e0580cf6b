-- Distinct (week, base id) keys of the execution and ticket rollups with membership flags.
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
, k AS (
  SELECT week, split_part(id_correo, '-', 1) AS mail_id, 1 AS e, 0 AS t FROM er
  UNION ALL SELECT week, id_correo, 0, 1 FROM tr
)
SELECT week, mail_id, max(e) = 1 AS in_execution, max(t) = 1 AS in_tickets FROM k GROUP BY ALL
