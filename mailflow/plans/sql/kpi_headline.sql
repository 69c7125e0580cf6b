-- Per week and level: all mails, headline-topic mails and tickets, their rate, and customers not found (overall row).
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
, sg AS (
  SELECT tj.week, tj.location, tj.sublocation, CASE WHEN s.segmento = 'GC' THEN 'GGCC' ELSE s.segmento END AS level
  FROM tj JOIN customer_segments s ON s.numero_documento = tj.documento
), sgk AS (SELECT * FROM sg WHERE level IN ('GGCC', 'ME', 'PE')),
rules AS (SELECT DISTINCT kpi_topic, match_on, lower(regexp_replace(strip_accents(mail_label), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) AS label FROM kpi_topics),
trules AS (SELECT DISTINCT kpi_topic, lower(regexp_replace(strip_accents(ticket_label), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) AS tlabel FROM kpi_topics),
weeks AS (SELECT week FROM tj UNION SELECT week FROM tr),
grid AS (
  SELECT w.week, t.kpi_topic, l.level FROM weeks w, (SELECT DISTINCT kpi_topic FROM kpi_topics) t,
       (VALUES ('GGCC'), ('ME'), ('PE')) l(level)
), mails AS (
  SELECT r.kpi_topic, s.week, s.level, count(*) AS mails FROM sgk s JOIN rules r
    ON (r.match_on = 'subtopic' AND s.sublocation IS NOT NULL AND lower(regexp_replace(strip_accents(s.sublocation), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) = r.label)
    OR (r.match_on = 'topic' AND s.location IS NOT NULL AND lower(regexp_replace(strip_accents(s.location), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) = r.label)
  GROUP BY ALL
), allm AS (SELECT week, level, count(*) AS all_mails FROM sgk WHERE location IS NOT NULL GROUP BY ALL),
tix AS (
  SELECT r.kpi_topic, t.week, t.segmento AS level, count(*) AS tickets
  FROM tr t JOIN trules r ON lower(regexp_replace(strip_accents(t.automatismo), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) = r.tlabel WHERE t.segmento IN ('GGCC', 'ME', 'PE') GROUP BY ALL
), seg AS (
  SELECT g.week, g.kpi_topic, g.level, coalesce(m.mails, 0) AS mails, coalesce(t.tickets, 0) AS tickets,
         coalesce(a.all_mails, 0) AS all_mails
  FROM grid g LEFT JOIN mails m USING (week, kpi_topic, level) LEFT JOIN tix t USING (week, kpi_topic, level)
  LEFT JOIN allm a USING (week, level)
), lv AS (
  SELECT * FROM seg
  UNION ALL SELECT week, kpi_topic, 'overall', sum(mails), sum(tickets), sum(all_mails) FROM seg GROUP BY week, kpi_topic
)
, hd AS (SELECT DISTINCT kpi_topic FROM kpi_topics WHERE headline),
nf AS (SELECT week, count(*) FILTER (WHERE contains(status, 'CLIENTE_NO_ENCONTRADO')) AS nf FROM tj GROUP BY week),
agg AS (
  SELECT lv.week, lv.level, max(lv.all_mails) AS all_mails,
         coalesce(sum(lv.mails) FILTER (WHERE hd.kpi_topic IS NOT NULL), 0) AS hm,
         coalesce(sum(lv.tickets) FILTER (WHERE hd.kpi_topic IS NOT NULL), 0) AS ht
  FROM lv LEFT JOIN hd ON hd.kpi_topic = lv.kpi_topic GROUP BY ALL
)
SELECT agg.week, agg.level, CAST(all_mails AS BIGINT) AS all_mails, CAST(hm AS BIGINT) AS headline_mails,
       CAST(ht AS BIGINT) AS headline_tickets, CASE WHEN hm = 0 THEN 0.0 ELSE ht / hm END AS headline_rate,
       CAST(CASE WHEN agg.level = 'overall' THEN coalesce(nf.nf, 0) END AS BIGINT) AS not_found
FROM agg LEFT JOIN nf ON nf.week = agg.week
