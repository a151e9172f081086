-- person_count_int
SELECT id_vivienda, CAST(cant_per AS BIGINT) AS cant_per FROM dwellings
