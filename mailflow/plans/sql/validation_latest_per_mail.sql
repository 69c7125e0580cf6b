-- Newest validation row per base id over the whole log; null ids form one group.
SELECT mail_id, id_correo, event_ts, validado, automatismo, segmento, documento, matricula_asesor FROM (
  SELECT split_part(id_correo, '-', 1) AS mail_id, *,
         row_number() OVER (PARTITION BY split_part(id_correo, '-', 1) ORDER BY event_ts DESC NULLS LAST,
           id_correo NULLS FIRST, event_ts NULLS FIRST, validado NULLS FIRST, automatismo NULLS FIRST,
           segmento NULLS FIRST, documento NULLS FIRST, matricula_asesor NULLS FIRST) AS rn
  FROM validations) WHERE rn = 1
