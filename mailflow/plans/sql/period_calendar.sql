-- One row per week of the validation log with its bounds, run date, folder label and header range label.
WITH w AS (SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week FROM validations)
SELECT week, timezone('UTC', CAST(week AS TIMESTAMP) - INTERVAL 1 HOUR) AS start_ts,
       timezone('UTC', CAST(week AS TIMESTAMP) + INTERVAL 167 HOUR) AS end_ts, CAST(week + 7 AS DATE) AS run_date,
       (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] || '/' || day(week + 7) || '_' || (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 7)] AS folder_label,
       day(week) || '-' || substr((['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week)], 1, 3) || ' - ' || day(week + 4) || '-' || substr((['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(week + 4)], 1, 3) AS range_label
FROM w
