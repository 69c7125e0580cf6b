-- Per (week, base id): ordered distinct ' | '-joined lists of the execution attributes and the row count.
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
  SELECT *, split_part(id_correo, '-', 1) AS mail_id,
         row_number() OVER (PARTITION BY week, split_part(id_correo, '-', 1)
                            ORDER BY id_correo NULLS FIRST, automatismo NULLS FIRST) AS pos
  FROM er
), longv AS (
  SELECT week, mail_id, pos, 'enc' AS k, trim(encontrados) AS val FROM r
  UNION ALL SELECT week, mail_id, pos, 'idu', trim(idu_contexto) FROM r
  UNION ALL SELECT week, mail_id, pos, 'aut', trim(automatismo) FROM r
  UNION ALL SELECT week, mail_id, pos, 'seg', trim(segmento) FROM r
  UNION ALL SELECT week, mail_id, pos, 'doc', trim(documento) FROM r
  UNION ALL SELECT week, mail_id, pos, 'mat', trim(matricula_asesor) FROM r
), firsts AS (
  SELECT week, mail_id, k, val, min(pos) AS p FROM longv WHERE val IS NOT NULL AND val <> '' GROUP BY ALL
), lists AS (
  SELECT week, mail_id, k, string_agg(val, ' | ' ORDER BY p) AS txt FROM firsts GROUP BY ALL
)
SELECT r.week, r.mail_id,
       coalesce(max(l1.txt), '') AS ejecucion_encontrados, coalesce(max(l2.txt), '') AS ejecucion_idu,
       coalesce(max(l3.txt), '') AS ejecucion_automatismos, coalesce(max(l4.txt), '') AS ejecucion_segmentos,
       coalesce(max(l5.txt), '') AS ejecucion_documentos, coalesce(max(l6.txt), '') AS ejecucion_matriculas,
       CAST(count(DISTINCT r.pos) AS BIGINT) AS ejecucion_rows
FROM r
LEFT JOIN lists l1 ON l1.week = r.week AND l1.mail_id = r.mail_id AND l1.k = 'enc'
LEFT JOIN lists l2 ON l2.week = r.week AND l2.mail_id = r.mail_id AND l2.k = 'idu'
LEFT JOIN lists l3 ON l3.week = r.week AND l3.mail_id = r.mail_id AND l3.k = 'aut'
LEFT JOIN lists l4 ON l4.week = r.week AND l4.mail_id = r.mail_id AND l4.k = 'seg'
LEFT JOIN lists l5 ON l5.week = r.week AND l5.mail_id = r.mail_id AND l5.k = 'doc'
LEFT JOIN lists l6 ON l6.week = r.week AND l6.mail_id = r.mail_id AND l6.k = 'mat'
GROUP BY r.week, r.mail_id
