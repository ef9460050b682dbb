-- The ten companies with the most patents. Links are counted before names are joined on.
WITH portfolio AS (
    SELECT company_id, count(DISTINCT patent_id) AS patent_count
    FROM patent_company
    WHERE patent_id IS NOT NULL
    GROUP BY company_id
)
SELECT company_id, name AS company, patent_count
FROM portfolio JOIN companies USING (company_id)
ORDER BY patent_count DESC, company, company_id
LIMIT 10
