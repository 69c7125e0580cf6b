-- Per (topic, mail) handled in normal mode: seconds from the first opening to the first contact closure.
WITH p AS (
  SELECT *, split_part(idu, '-', 1) AS k, split_part(matricula_asesor, '@', 1) AS agent FROM process_log WHERE entorno = 'PROD'
), o AS (
  SELECT k, event_ts AS hora_apertura_ficha FROM (
    SELECT k, event_ts, row_number() OVER (PARTITION BY k ORDER BY event_ts, event_id) AS rn FROM p
    WHERE pagename = 'AperturaFicha' AND agent IS NOT NULL AND agent NOT IN ('t900001', 't900002', 't900003'))
  WHERE rn = 1
), c AS (
  SELECT k, event_ts AS hora_cierre FROM (
    SELECT k, event_ts, row_number() OVER (PARTITION BY k ORDER BY event_ts, event_id) AS rn FROM p
    WHERE pagename = 'CierreContacto') WHERE rn = 1
), h AS (
  SELECT DISTINCT queuename AS topic, k FROM p
  WHERE pagename = 'Tramitacion' AND agent IS NOT NULL AND agent NOT IN ('t900001', 't900002', 't900003')
)
SELECT topic, h.k AS idu, hora_cierre, hora_apertura_ficha,
       (epoch_us(hora_cierre) - epoch_us(hora_apertura_ficha)) / 1e6 AS tiempo_total_s
FROM h JOIN c ON c.k = h.k JOIN o ON o.k = h.k WHERE epoch_us(hora_cierre) - epoch_us(hora_apertura_ficha) >= 0
