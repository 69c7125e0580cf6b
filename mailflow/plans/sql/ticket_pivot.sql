-- Automation x segment ticket counts per week, blank labels, zero-filled grid, row/column/grand totals.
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
  SELECT week, CASE WHEN automatismo IS NULL OR automatismo = '' THEN '(blank)' ELSE automatismo END AS row_label,
         CASE WHEN segmento IS NULL OR segmento = '' THEN '(blank)' ELSE segmento END AS col_label
  FROM tr
), grid AS (
  SELECT a.week, a.row_label, b.col_label
  FROM (SELECT DISTINCT week, row_label FROM r) a JOIN (SELECT DISTINCT week, col_label FROM r) b ON a.week = b.week
), cells AS (
  SELECT g.week, g.row_label, g.col_label, count(r.week) AS n
  FROM grid g LEFT JOIN r ON r.week = g.week AND r.row_label = g.row_label AND r.col_label = g.col_label
  GROUP BY ALL
)
SELECT week, row_label, col_label, CAST(n AS BIGINT) AS n FROM cells
UNION ALL SELECT week, row_label, 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, row_label
UNION ALL SELECT week, 'Total', col_label, CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, col_label
UNION ALL SELECT week, 'Total', 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week
