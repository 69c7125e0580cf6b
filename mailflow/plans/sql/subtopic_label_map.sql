-- Every raw subtopic label of classification rows with its canonical and folded forms and its frequency.
SELECT sublocation,
       CASE WHEN contains(sublocation, 'Duplicado de factura') THEN 'Duplicado de factura' ELSE sublocation END AS canonical,
       lower(regexp_replace(strip_accents(sublocation), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$', '', 'g')) AS folded,
       CAST(count(*) AS BIGINT) AS n
FROM classifier_log WHERE log_type = 'Clasificador' AND sublocation IS NOT NULL GROUP BY sublocation
