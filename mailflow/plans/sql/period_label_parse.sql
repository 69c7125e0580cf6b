-- Each week's folder label day part ('5_enero') parsed back to a date, read on the week's run date.
WITH w AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week FROM validations
), l AS (
  SELECT week, CAST(week + 7 AS DATE) AS run_date,
         day(week + 7) || '_' || (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre',
                                   'octubre','noviembre','diciembre'])[month(week + 7)] AS label
  FROM w
), p AS (
  SELECT *, CAST(regexp_extract(label, '^(\d{1,2})[_-]?([a-z]+)$', 1) AS INTEGER) AS d,
         (['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'])
           .list_position(substr(regexp_extract(label, '^(\d{1,2})[_-]?([a-z]+)$', 2), 1, 3)) AS m
  FROM l
)
SELECT week, label, run_date,
       make_date(CASE WHEN month(run_date) = 1 AND m = 12 THEN year(run_date) - 1 ELSE year(run_date) END, m, d) AS parsed
FROM p
