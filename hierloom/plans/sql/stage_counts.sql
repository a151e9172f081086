-- stage_counts
SELECT 'enrich_dwellings' AS stage, count(*) AS elements FROM dwellings
UNION ALL SELECT 'enrich_households', count(*) FROM households
UNION ALL SELECT 'enrich_persons', count(*) FROM persons
UNION ALL SELECT 'join_dwelling_household', count(*) FROM (SELECT id_vivienda FROM dwellings UNION SELECT id_vivienda FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL)
UNION ALL SELECT 'join_household_person', count(*) FROM (SELECT id_vivienda, id_hogar FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL UNION SELECT id_vivienda, id_hogar FROM persons WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL)
UNION ALL SELECT 'clean', count(*) FROM persons WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL
