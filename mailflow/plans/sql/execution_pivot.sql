-- Automation x (found flag, segment) counts over the full product of observed levels, with totals.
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
, r AS (
  SELECT week, automatismo AS row_label, encontrados,
         CASE WHEN segmento IS NULL OR segmento = '' THEN '(blank)' ELSE segmento END AS seg
  FROM er
), grid AS (
  SELECT a.week, a.row_label, b.encontrados, c.seg
  FROM (SELECT DISTINCT week, row_label FROM r) a
  JOIN (SELECT DISTINCT week, encontrados FROM r) b ON a.week = b.week
  JOIN (SELECT DISTINCT week, seg FROM r) c ON a.week = c.week
), cells AS (
  SELECT g.week, g.row_label, g.encontrados, g.seg,
         (SELECT count(*) FROM r WHERE r.week = g.week AND r.row_label = g.row_label
            AND r.encontrados = g.encontrados AND r.seg = g.seg) AS n
  FROM grid g
)
SELECT week, row_label, encontrados, seg, CAST(n AS BIGINT) AS n FROM cells
UNION ALL SELECT week, row_label, encontrados, 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, row_label, encontrados
UNION ALL SELECT week, row_label, 'Total', 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, row_label
UNION ALL SELECT week, 'Total', encontrados, seg, CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, encontrados, seg
UNION ALL SELECT week, 'Total', encontrados, 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week, encontrados
UNION ALL SELECT week, 'Total', 'Total', 'Total', CAST(sum(n) AS BIGINT) FROM cells GROUP BY week
