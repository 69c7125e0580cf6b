-- Per week and customer tax id: validated-log mails, validated mails, tickets, and the smallest dimension segment.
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
), t AS (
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
, a AS (
  SELECT week, documento, count(*) AS mails, count(*) FILTER (WHERE validado = 'VALIDADO') AS validated
  FROM vf WHERE documento IS NOT NULL GROUP BY ALL
), b AS (SELECT week, documento, count(*) AS tickets FROM tr WHERE documento IS NOT NULL GROUP BY ALL),
k AS (SELECT week, documento FROM a UNION SELECT week, documento FROM b),
s AS (SELECT numero_documento, min(segmento) AS segmento FROM customer_segments WHERE segmento IS NOT NULL GROUP BY 1)
SELECT k.week, k.documento, s.segmento, CAST(coalesce(a.mails, 0) AS BIGINT) AS mails,
       CAST(coalesce(a.validated, 0) AS BIGINT) AS validated, CAST(coalesce(b.tickets, 0) AS BIGINT) AS tickets
FROM k LEFT JOIN a USING (week, documento) LEFT JOIN b USING (week, documento)
LEFT JOIN s ON s.numero_documento = k.documento
