-- Display order of the ticket pivot labels per week and axis: sorted, then (blank), then Total; (blank) follows PE on columns.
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
), labels AS (
  SELECT DISTINCT week, 'row' AS axis, row_label AS label FROM r
  UNION SELECT DISTINCT week, 'col', col_label FROM r
  UNION SELECT DISTINCT week, 'row', 'Total' FROM r
  UNION SELECT DISTINCT week, 'col', 'Total' FROM r
), others AS (
  SELECT *, row_number() OVER (PARTITION BY week, axis ORDER BY label COLLATE "C") AS p
  FROM labels WHERE label NOT IN ('(blank)', 'Total')
), pe AS (
  SELECT week, max(p) FILTER (WHERE label = 'PE') AS pe_pos, count(*) AS n_others FROM others WHERE axis = 'col' GROUP BY week
), keyed AS (
  SELECT l.week, l.axis, l.label,
         CASE WHEN l.label = 'Total' THEN 1e9
              WHEN l.label = '(blank)' AND l.axis = 'col' AND pe.pe_pos IS NOT NULL THEN pe.pe_pos + 0.5
              WHEN l.label = '(blank)' THEN 1e8
              ELSE o.p END AS k
  FROM labels l LEFT JOIN others o ON o.week = l.week AND o.axis = l.axis AND o.label = l.label
  LEFT JOIN pe ON pe.week = l.week
)
SELECT week, axis, label, CAST(row_number() OVER (PARTITION BY week, axis ORDER BY k) AS BIGINT) AS position FROM keyed
