-- Per log and week: rows, rows more than a day late, and the largest arrival lag in seconds.
WITH r AS (
  SELECT 'classifier' AS source, event_ts, ingested_at FROM classifier_log
  UNION ALL SELECT 'process', event_ts, ingested_at FROM process_log
), l AS (
  SELECT source, CAST(date_trunc('week', timezone('UTC', event_ts) + INTERVAL 1 HOUR) AS DATE) AS week,
         (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS lag FROM r
)
SELECT source, week, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_1d,
       CAST(max(lag) AS DOUBLE) AS max_lag_s
FROM l GROUP BY ALL
