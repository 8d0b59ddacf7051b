WITH cells AS (
    SELECT row_number() OVER () AS id,
           unnest(['country', 'year', 'comm_code', 'commodity', 'flow', 'unit', 'category']) AS c,
           unnest([country, CAST(year AS VARCHAR), comm_code, commodity, flow, unit, category]) AS v
    FROM trade_records
),
pairs AS (
    SELECT a.c AS determinant, b.c AS dependent, a.v AS x, b.v AS y, count(*) AS n
    FROM cells a JOIN cells b ON a.id = b.id AND a.c <> b.c
    GROUP BY ALL
),
by_value AS (
    SELECT determinant, dependent, x, sum(n) AS n, max(n) AS usual, count(*) AS k FROM pairs GROUP BY ALL
),
missed AS (
    SELECT c, sum(n) - max(n) AS missed FROM (SELECT c, v, count(*) AS n FROM cells GROUP BY ALL) GROUP BY c
)
SELECT determinant, dependent, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_values,
       count(*) FILTER (k > 1) AS n_ambiguous, CAST(sum(n - usual) AS BIGINT) AS n_exceptions,
       (any_value(missed) - sum(n - usual)) / nullif(any_value(missed), 0) AS strength
FROM by_value JOIN missed ON missed.c = dependent
GROUP BY determinant, dependent
