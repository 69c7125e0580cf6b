-- Ticket rows minus blank-automation rows of mails (base id) that have a real automation anywhere.
WITH t AS (
  SELECT *, split_part(id_correo, '-', 1) AS mail_id,
         (automatismo IS NULL OR trim(automatismo, ' '||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) = '' OR automatismo = '(blank)') AS blank
  FROM tickets
), real_mails AS (SELECT DISTINCT mail_id FROM t WHERE NOT blank)
SELECT id_correo, event_ts, automatismo, segmento, documento, matricula_asesor FROM t
WHERE NOT blank OR mail_id NOT IN (SELECT mail_id FROM real_mails WHERE mail_id IS NOT NULL)
   OR mail_id IS NULL
