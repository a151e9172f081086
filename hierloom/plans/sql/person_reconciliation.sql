-- person_reconciliation
WITH hk AS (SELECT DISTINCT id_vivienda, id_hogar FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL),
pv AS (SELECT p.*, hk.id_hogar IS NOT NULL AS has_h, EXISTS (SELECT 1 FROM dwellings d WHERE d.id_vivienda = p.id_vivienda) AS has_d FROM persons p LEFT JOIN hk ON p.id_vivienda = hk.id_vivienda AND p.id_hogar = hk.id_hogar WHERE p.id_vivienda IS NOT NULL AND p.id_hogar IS NOT NULL AND p.id_persona IS NOT NULL)
SELECT (SELECT count(*) FROM persons) AS persons_in, (SELECT count(*) FROM pv) AS output_rows, (SELECT count(*) FROM persons WHERE NOT (id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL)) AS rejected,
(SELECT count(*) FROM pv WHERE has_h) AS with_household, (SELECT count(*) FROM pv WHERE NOT has_h) AS without_household, (SELECT count(*) FROM pv WHERE has_h AND NOT has_d) AS without_dwelling
