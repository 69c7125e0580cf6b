-- One ticket row per (week, base id, automation) after dropping blank rows of mails with a real automation.
WITH t AS (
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
SELECT * FROM tr
