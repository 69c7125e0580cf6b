-- Per mode and topic: rows, mean, exact median and the reported statistic of handling time.
WITH p AS (
  SELECT *, split_part(idu, '-', 1) AS k, split_part(matricula_asesor, '@', 1) AS agent FROM process_log WHERE entorno = 'PROD'
), o AS (
  SELECT k, event_ts AS hora_apertura_ficha FROM (
    SELECT k, event_ts, row_number() OVER (PARTITION BY k ORDER BY event_ts, event_id) AS rn FROM p
    WHERE pagename = 'AperturaFicha' AND agent IS NOT NULL AND agent NOT IN ('t900001', 't900002', 't900003'))
  WHERE rn = 1
), s AS (
  SELECT event_id, queuename AS topic, k, event_ts AS tiempo_inicio FROM p
  WHERE starts_with(pagename, 'Contexto ') AND agent IS NOT NULL AND agent NOT IN ('t900001', 't900002', 't900003')
), ctx AS (
  SELECT 'contexto' AS mode, topic, (epoch_us(tiempo_inicio) - epoch_us(hora_apertura_ficha)) / 1e6 AS t
  FROM s JOIN o ON o.k = s.k
), c AS (
  SELECT k, event_ts AS hora_cierre FROM (
    SELECT k, event_ts, row_number() OVER (PARTITION BY k ORDER BY event_ts, event_id) AS rn FROM p
    WHERE pagename = 'CierreContacto') WHERE rn = 1
), h AS (
  SELECT DISTINCT queuename AS topic, k FROM p
  WHERE pagename = 'Tramitacion' AND agent IS NOT NULL AND agent NOT IN ('t900001', 't900002', 't900003')
), cl AS (
  SELECT 'cierre' AS mode, topic, (epoch_us(hora_cierre) - epoch_us(hora_apertura_ficha)) / 1e6 AS t
  FROM h JOIN c ON c.k = h.k JOIN o ON o.k = h.k
), r AS (SELECT * FROM ctx WHERE t >= 0 UNION ALL SELECT * FROM cl WHERE t >= 0)
SELECT mode, topic, CAST(count(*) AS BIGINT) AS n, avg(t) AS mean_s, quantile_cont(t, 0.5) AS median_s,
       CASE WHEN mode = 'cierre' OR topic = 'Duplicado Factura' THEN quantile_cont(t, 0.5) ELSE avg(t) END AS reported_s
FROM r GROUP BY mode, topic
