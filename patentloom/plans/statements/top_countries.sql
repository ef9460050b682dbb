-- The fifteen countries with the most patents. A patent counts once for each of its countries.
-- The links of the busiest inventors are salted, so that no task has to join them all.
WITH busiest AS (
    SELECT approx_top_k(hash(inventor_id), 20, 2000).item AS ids FROM patent_inventor
),
links AS (
    SELECT *, pmod(
        hash(patent_id, spark_partition_id()),
        if(array_contains((SELECT ids FROM busiest), hash(inventor_id)), 256, 1)
    ) AS salt
    FROM patent_inventor
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
),
located AS (
    SELECT inventor_id, country,
        if(array_contains((SELECT ids FROM busiest), hash(inventor_id)), 256, 1) AS salts
    FROM inventors
    WHERE country != ''
),
origin AS (
    SELECT DISTINCT patent_id, country
    FROM links
    JOIN (SELECT *, explode(sequence(0, salts - 1)) AS salt FROM located) USING (inventor_id, salt)
)
SELECT country, count(*) AS patent_count
FROM origin
GROUP BY country
ORDER BY patent_count DESC, country
LIMIT 15
