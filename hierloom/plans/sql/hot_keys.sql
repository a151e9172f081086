-- hot_keys
SELECT * FROM (
SELECT 'dwelling_household' AS join_name, row_number() OVER (ORDER BY count(*) DESC, id_vivienda) AS rank, id_vivienda, CAST(NULL AS BIGINT) AS id_hogar, count(*) AS rows
FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL GROUP BY id_vivienda) WHERE rank <= 20
UNION ALL SELECT * FROM (
SELECT 'household_person', row_number() OVER (ORDER BY count(*) DESC, id_vivienda, id_hogar) AS rank, id_vivienda, id_hogar, count(*) AS rows
FROM persons WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL GROUP BY id_vivienda, id_hogar) WHERE rank <= 20
