-- filter_persons_by_code
SELECT id_vivienda, id_hogar, id_persona, region, provincia, comuna, tipo_operativo, parentesco, sexo, edad, p23_est_civil, p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab FROM persons WHERE tipo_operativo = 1
