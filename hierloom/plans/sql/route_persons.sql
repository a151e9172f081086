-- route_persons
SELECT id_vivienda, id_hogar, id_persona, CASE WHEN id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL THEN 'ok' ELSE 'reject' END AS route FROM persons
