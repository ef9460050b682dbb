-- The ten inventors with the most patents. Links are counted before names are joined on.
WITH portfolio AS (
    SELECT inventor_id, count(DISTINCT patent_id) AS patent_count
    FROM patent_inventor
    WHERE patent_id IS NOT NULL
    GROUP BY inventor_id
)
SELECT inventor_id, name AS inventor, country, patent_count
FROM portfolio JOIN inventors USING (inventor_id)
ORDER BY patent_count DESC, inventor, inventor_id
LIMIT 10
