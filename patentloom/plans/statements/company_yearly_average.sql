-- The ten companies with the most patents per active year. Decimal division keeps halves exact.
-- The links of the patents with the most of them are salted, so that no task has to join them all.
WITH busiest AS (
    SELECT approx_top_k(hash(patent_id), 20, 2000).item AS ids FROM patent_company
),
links AS (
    SELECT *, pmod(
        hash(company_id, spark_partition_id()),
        if(array_contains((SELECT ids FROM busiest), hash(patent_id)), 256, 1)
    ) AS salt
    FROM patent_company
    WHERE patent_id IS NOT NULL AND company_id IS NOT NULL
),
dated AS (
    SELECT patent_id, year,
        if(array_contains((SELECT ids FROM busiest), hash(patent_id)), 256, 1) AS salts
    FROM patents
    WHERE year IS NOT NULL
),
yearly AS (
    SELECT company_id, count(DISTINCT patent_id) AS granted
    FROM links
    JOIN (SELECT *, explode(sequence(0, salts - 1)) AS salt FROM dated) USING (patent_id, salt)
    GROUP BY company_id, year
),
activity AS (
    SELECT company_id, count(*) AS years_active, sum(granted) AS total_patents
    FROM yearly
    GROUP BY company_id
)
SELECT
    company_id,
    name AS company,
    years_active,
    total_patents,
    double(round(total_patents::DECIMAL(19, 0) / years_active, 2)) AS avg_patents_per_year
FROM activity JOIN companies USING (company_id)
ORDER BY avg_patents_per_year DESC, total_patents DESC, company_id
LIMIT 10
