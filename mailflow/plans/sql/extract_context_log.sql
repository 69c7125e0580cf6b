-- Production orchestrator context executions with week and run-date folder label.
WITH p AS (SELECT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week, * FROM process_log WHERE entorno = 'PROD' AND contains(pagename, 'Contexto'))
SELECT event_id, week, (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] || '/' || day(week + 7) || '_' || (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] AS folder_label,
       idu, documento, matricula_asesor, pagename, queuename FROM p
