-- suppression_by_region
WITH terr AS (SELECT DISTINCT codigo, division, territorio FROM territories)
SELECT COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(p.region AS VARCHAR)), 'S/I') AS region, count(*) AS persons, count(*) FILTER (WHERE edad = -66) AS age_suppressed, count(*) FILTER (WHERE p27_nacionalidad = -66) AS nationality_suppressed, count(*) FILTER (WHERE p31_religion = -66) AS religion_suppressed FROM persons p GROUP BY 1
