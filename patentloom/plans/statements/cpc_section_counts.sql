-- Patents per technology section. A patent counts once in each of its sections.
WITH membership AS (
    SELECT DISTINCT patent_id, section_code FROM patent_cpc WHERE patent_id IS NOT NULL
)
SELECT section_code, description, patent_count
FROM (SELECT section_code, count(*) AS patent_count FROM membership GROUP BY section_code)
JOIN cpc_sections USING (section_code)
ORDER BY patent_count DESC, section_code
