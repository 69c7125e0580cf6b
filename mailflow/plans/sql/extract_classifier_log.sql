-- Assistant classification rows (no polling rows, no empty reads) with week and run-date folder label.
WITH c AS (SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, * FROM classifier_log
  WHERE proyecto = 'MAIL_ASSISTANT' AND log_type = 'Clasificador' AND (cantidad IS NULL OR cantidad <> 0))
SELECT week, (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] || '/' || day(week + 7) || '_' || (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] AS folder_label,
       id_lotus, event_ts, location, sublocation, subject, question, mail_to_agent FROM c
