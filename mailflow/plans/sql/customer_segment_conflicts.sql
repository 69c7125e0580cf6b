-- Customers listed more than once in the segment dimension with their sorted distinct segments.
SELECT numero_documento, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(list_sort(list_distinct(list(segmento) FILTER (WHERE segmento IS NOT NULL))), []) AS segments,
       count(DISTINCT segmento) > 1 AS conflicting
FROM customer_segments GROUP BY numero_documento HAVING count(*) >= 2
