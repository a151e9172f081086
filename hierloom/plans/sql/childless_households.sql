-- childless_households
SELECT h.id_vivienda, h.id_hogar, count(*) AS n_rows, bool_or(EXISTS (SELECT 1 FROM dwellings d WHERE d.id_vivienda = h.id_vivienda)) AS has_dwelling FROM households h WHERE h.id_vivienda IS NOT NULL AND h.id_hogar IS NOT NULL AND NOT EXISTS (SELECT 1 FROM persons p WHERE p.id_vivienda = h.id_vivienda AND p.id_hogar = h.id_hogar AND p.id_persona IS NOT NULL) GROUP BY 1, 2
