-- childless_dwellings
SELECT id_vivienda, count(*) AS n_rows FROM dwellings d WHERE NOT EXISTS (SELECT 1 FROM households h WHERE h.id_vivienda = d.id_vivienda AND h.id_hogar IS NOT NULL) GROUP BY id_vivienda
