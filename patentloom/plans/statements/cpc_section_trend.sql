-- Patents per year and technology section.
WITH volume AS (
    SELECT year, section_code, count(*) AS patent_count
    FROM (SELECT DISTINCT patent_id, section_code FROM patent_cpc)
    JOIN patents USING (patent_id)
    WHERE year IS NOT NULL
    GROUP BY year, section_code
)
SELECT year, section_code, description, patent_count
FROM volume JOIN cpc_sections USING (section_code)
ORDER BY year, patent_count DESC, section_code
