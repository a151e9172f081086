-- household_count_default
SELECT id_vivienda, COALESCE(NULLIF(cant_hog, 0), -1) AS cant_hog FROM dwellings
