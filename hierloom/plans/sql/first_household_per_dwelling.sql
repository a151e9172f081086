-- first_household_per_dwelling
SELECT h.id_vivienda, min(h.id_hogar) AS id_hogar, bool_or(EXISTS (SELECT 1 FROM dwellings d WHERE d.id_vivienda = h.id_vivienda)) AS has_dwelling, count(*) - 1 AS n_dropped FROM households h WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL GROUP BY h.id_vivienda
