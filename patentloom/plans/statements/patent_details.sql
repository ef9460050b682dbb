-- The first fifty combinations of a patent, an inventor and an owner, newest first.
-- Each patent gives at least one row, so only the first fifty patents are joined.
WITH newest AS (
    SELECT patent_id, title, year FROM patents ORDER BY year DESC, patent_id LIMIT 50
),
people AS (
    SELECT DISTINCT patent_id, inventor_id, name AS inventor, country
    FROM patent_inventor
    LEFT SEMI JOIN newest USING (patent_id)
    JOIN inventors USING (inventor_id)
),
firms AS (
    SELECT DISTINCT patent_id, company_id, name AS company
    FROM patent_company
    LEFT SEMI JOIN newest USING (patent_id)
    JOIN companies USING (company_id)
)
SELECT patent_id, title, year, inventor, country, company
FROM newest LEFT JOIN people USING (patent_id) LEFT JOIN firms USING (patent_id)
ORDER BY year DESC, patent_id, inventor_id, company_id
LIMIT 50
