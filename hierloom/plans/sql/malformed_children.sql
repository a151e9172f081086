-- malformed_children
SELECT 'households' AS source, id_vivienda, id_hogar, CAST(NULL AS BIGINT) AS id_persona FROM households WHERE id_vivienda IS NULL OR id_hogar IS NULL UNION ALL SELECT 'persons', id_vivienda, id_hogar, id_persona FROM persons WHERE id_vivienda IS NULL OR id_hogar IS NULL OR id_persona IS NULL
