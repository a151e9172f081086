-- parent_key_reconciliation
SELECT 'dwelling_household' AS join_name, count(*) AS parent_keys, count(*) FILTER (WHERE m) AS matched, count(*) FILTER (WHERE NOT m) AS rejected FROM (
SELECT id_vivienda, EXISTS (SELECT 1 FROM households h WHERE h.id_vivienda = d.id_vivienda AND h.id_hogar IS NOT NULL) AS m FROM (SELECT DISTINCT id_vivienda FROM dwellings) d)
UNION ALL SELECT 'household_person', count(*), count(*) FILTER (WHERE m), count(*) FILTER (WHERE NOT m) FROM (
SELECT EXISTS (SELECT 1 FROM persons p WHERE p.id_vivienda = h.id_vivienda AND p.id_hogar = h.id_hogar AND p.id_persona IS NOT NULL) AS m FROM (SELECT DISTINCT id_vivienda, id_hogar FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL) h)
