-- Seconds from a mail's first opening to each context-mode step, service accounts excluded, negatives dropped.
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
)
SELECT event_id, topic, s.k AS idu, tiempo_inicio, hora_apertura_ficha,
       (epoch_us(tiempo_inicio) - epoch_us(hora_apertura_ficha)) / 1e6 AS tiempo_total_s
FROM s JOIN o ON o.k = s.k WHERE epoch_us(tiempo_inicio) - epoch_us(hora_apertura_ficha) >= 0
