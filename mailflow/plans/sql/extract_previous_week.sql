-- Validation and ticket rows of the reporting week before the week of 2026-01-07, tagged with their source.
SELECT 'validaciones' AS source, id_correo, event_ts, validado, automatismo, segmento, documento, matricula_asesor
FROM validations WHERE event_ts >= TIMESTAMPTZ '2025-12-28 23:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-04 23:00:00+00'
UNION ALL
SELECT 'fichas_levantadas', id_correo, event_ts, NULL, automatismo, segmento, documento, matricula_asesor
FROM tickets WHERE event_ts >= TIMESTAMPTZ '2025-12-28 23:00:00+00' AND event_ts < TIMESTAMPTZ '2026-01-04 23:00:00+00'
