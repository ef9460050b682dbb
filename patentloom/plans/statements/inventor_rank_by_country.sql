-- The first fifty ranked inventors by country, with their worldwide number.
-- Ranks come from one row per country and count, so no window holds a country's inventors.
WITH ranked AS (
    SELECT inventor_id, name AS inventor, country, patent_count
    FROM (
        SELECT inventor_id, count(DISTINCT patent_id) AS patent_count
        FROM patent_inventor
        WHERE patent_id IS NOT NULL
        GROUP BY inventor_id
    )
    JOIN inventors USING (inventor_id)
    WHERE country != ''
),
tier AS (
    SELECT
        country,
        patent_count,
        1 - size + sum(size) OVER in_country AS country_rank,
        bigint(row_number() OVER in_country) AS country_dense_rank,
        sum(size) OVER (ORDER BY patent_count DESC, country) - size AS ahead
    FROM (SELECT country, patent_count, count(*) AS size FROM ranked GROUP BY country, patent_count)
    WINDOW in_country AS (PARTITION BY country ORDER BY patent_count DESC)
),
leader AS (
    SELECT *, row_number() OVER (PARTITION BY country, patent_count ORDER BY inventor_id) AS place
    FROM (SELECT * FROM ranked ORDER BY country, patent_count DESC, inventor_id LIMIT 50)
)
SELECT
    country, inventor, patent_count, country_rank, country_dense_rank, ahead + place AS global_row
FROM leader JOIN tier USING (country, patent_count)
ORDER BY country, global_row
