-- The yearly trend. Years without patents are absent.
SELECT year, count(*) AS patent_count
FROM patents
WHERE year IS NOT NULL
GROUP BY year
ORDER BY year
