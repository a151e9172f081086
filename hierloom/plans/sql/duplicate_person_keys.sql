-- duplicate_person_keys
SELECT id_vivienda, id_hogar, id_persona, count(*) AS rows, count(DISTINCT (id_vivienda, id_hogar, id_persona, region, provincia, comuna, tipo_operativo, parentesco, sexo, edad, p23_est_civil, p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab)) AS versions FROM persons WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
