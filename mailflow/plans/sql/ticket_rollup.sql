-- Per (week, base id): ticket count, time range, ordered distinct attribute lists and the has-ticket flag.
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
, r AS (
  SELECT *, row_number() OVER (PARTITION BY week, id_correo ORDER BY event_ts NULLS FIRST, automatismo NULLS FIRST) AS pos
  FROM tr
), longv AS (
  SELECT week, id_correo, pos, 'aut' AS k, trim(automatismo) AS val FROM r
  UNION ALL SELECT week, id_correo, pos, 'seg', trim(segmento) FROM r
  UNION ALL SELECT week, id_correo, pos, 'doc', trim(documento) FROM r
  UNION ALL SELECT week, id_correo, pos, 'mat', trim(matricula_asesor) FROM r
), firsts AS (
  SELECT week, id_correo, k, val, min(pos) AS p FROM longv WHERE val IS NOT NULL AND val <> '' GROUP BY ALL
), lists AS (
  SELECT week, id_correo, k, string_agg(val, ' | ' ORDER BY p) AS txt FROM firsts GROUP BY ALL
), base AS (
  SELECT week, id_correo, count(*) AS fichas_rows, min(event_ts) AS fichas_ts_min, max(event_ts) AS fichas_ts_max
  FROM tr GROUP BY ALL
)
SELECT b.week, b.id_correo AS mail_id, CAST(b.fichas_rows AS BIGINT) AS fichas_rows, b.fichas_ts_min, b.fichas_ts_max,
       coalesce((SELECT txt FROM lists l WHERE l.week = b.week AND l.id_correo = b.id_correo AND k = 'aut'), '') AS fichas_automatismos,
       coalesce((SELECT txt FROM lists l WHERE l.week = b.week AND l.id_correo = b.id_correo AND k = 'seg'), '') AS fichas_segmentos,
       coalesce((SELECT txt FROM lists l WHERE l.week = b.week AND l.id_correo = b.id_correo AND k = 'doc'), '') AS fichas_documentos,
       coalesce((SELECT txt FROM lists l WHERE l.week = b.week AND l.id_correo = b.id_correo AND k = 'mat'), '') AS fichas_matriculas,
       'SI' AS tiene_ficha
FROM base b
