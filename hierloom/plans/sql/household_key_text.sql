-- household_key_text
SELECT id_vivienda, id_hogar, COALESCE(CAST(id_vivienda AS VARCHAR), 'None') || '|' || COALESCE(CAST(id_hogar AS VARCHAR), 'None') AS key_text FROM households
