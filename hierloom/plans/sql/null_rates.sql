-- null_rates
SELECT 'dwellings' AS table_name, 'id_vivienda' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_vivienda IS NULL) AS nulls, (count(*) FILTER (WHERE id_vivienda IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, (count(*) FILTER (WHERE region IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'provincia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE provincia IS NULL) AS nulls, (count(*) FILTER (WHERE provincia IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'comuna' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comuna IS NULL) AS nulls, (count(*) FILTER (WHERE comuna IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'tipo_operativo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tipo_operativo IS NULL) AS nulls, (count(*) FILTER (WHERE tipo_operativo IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p2_tipo_vivienda' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p2_tipo_vivienda IS NULL) AS nulls, (count(*) FILTER (WHERE p2_tipo_vivienda IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p3a_estado_ocupacion' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p3a_estado_ocupacion IS NULL) AS nulls, (count(*) FILTER (WHERE p3a_estado_ocupacion IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p3b_estado_ocupacion' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p3b_estado_ocupacion IS NULL) AS nulls, (count(*) FILTER (WHERE p3b_estado_ocupacion IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p6_fuente_agua' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p6_fuente_agua IS NULL) AS nulls, (count(*) FILTER (WHERE p6_fuente_agua IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p8_serv_hig' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p8_serv_hig IS NULL) AS nulls, (count(*) FILTER (WHERE p8_serv_hig IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'p10_basura' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p10_basura IS NULL) AS nulls, (count(*) FILTER (WHERE p10_basura IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'cant_per' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cant_per IS NULL) AS nulls, (count(*) FILTER (WHERE cant_per IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'cant_hog' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cant_hog IS NULL) AS nulls, (count(*) FILTER (WHERE cant_hog IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'dwellings' AS table_name, 'indice_hacinamiento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE indice_hacinamiento IS NULL) AS nulls, (count(*) FILTER (WHERE indice_hacinamiento IS NULL)) / count(*) AS null_share FROM dwellings UNION ALL SELECT 'households' AS table_name, 'id_hogar' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_hogar IS NULL) AS nulls, (count(*) FILTER (WHERE id_hogar IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'id_vivienda' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_vivienda IS NULL) AS nulls, (count(*) FILTER (WHERE id_vivienda IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, (count(*) FILTER (WHERE region IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'provincia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE provincia IS NULL) AS nulls, (count(*) FILTER (WHERE provincia IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'comuna' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comuna IS NULL) AS nulls, (count(*) FILTER (WHERE comuna IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'tipo_operativo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tipo_operativo IS NULL) AS nulls, (count(*) FILTER (WHERE tipo_operativo IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p12_tenencia_viv' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p12_tenencia_viv IS NULL) AS nulls, (count(*) FILTER (WHERE p12_tenencia_viv IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p13_comb_cocina' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p13_comb_cocina IS NULL) AS nulls, (count(*) FILTER (WHERE p13_comb_cocina IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p14_comb_calefaccion' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p14_comb_calefaccion IS NULL) AS nulls, (count(*) FILTER (WHERE p14_comb_calefaccion IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p15a_serv_tel_movil' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p15a_serv_tel_movil IS NULL) AS nulls, (count(*) FILTER (WHERE p15a_serv_tel_movil IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p15b_serv_compu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p15b_serv_compu IS NULL) AS nulls, (count(*) FILTER (WHERE p15b_serv_compu IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p15d_serv_internet_fija' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p15d_serv_internet_fija IS NULL) AS nulls, (count(*) FILTER (WHERE p15d_serv_internet_fija IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'p15e_serv_internet_movil' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p15e_serv_internet_movil IS NULL) AS nulls, (count(*) FILTER (WHERE p15e_serv_internet_movil IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'households' AS table_name, 'tipologia_hogar' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tipologia_hogar IS NULL) AS nulls, (count(*) FILTER (WHERE tipologia_hogar IS NULL)) / count(*) AS null_share FROM households UNION ALL SELECT 'persons' AS table_name, 'id_vivienda' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_vivienda IS NULL) AS nulls, (count(*) FILTER (WHERE id_vivienda IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'id_hogar' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_hogar IS NULL) AS nulls, (count(*) FILTER (WHERE id_hogar IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'id_persona' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id_persona IS NULL) AS nulls, (count(*) FILTER (WHERE id_persona IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, (count(*) FILTER (WHERE region IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'provincia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE provincia IS NULL) AS nulls, (count(*) FILTER (WHERE provincia IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'comuna' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comuna IS NULL) AS nulls, (count(*) FILTER (WHERE comuna IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'tipo_operativo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tipo_operativo IS NULL) AS nulls, (count(*) FILTER (WHERE tipo_operativo IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'parentesco' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parentesco IS NULL) AS nulls, (count(*) FILTER (WHERE parentesco IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'sexo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sexo IS NULL) AS nulls, (count(*) FILTER (WHERE sexo IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'edad' AS column_name, count(*) AS rows, count(*) FILTER (WHERE edad IS NULL) AS nulls, (count(*) FILTER (WHERE edad IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'p23_est_civil' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p23_est_civil IS NULL) AS nulls, (count(*) FILTER (WHERE p23_est_civil IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'p25_lug_nacimiento_rec' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p25_lug_nacimiento_rec IS NULL) AS nulls, (count(*) FILTER (WHERE p25_lug_nacimiento_rec IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'p27_nacionalidad' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p27_nacionalidad IS NULL) AS nulls, (count(*) FILTER (WHERE p27_nacionalidad IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'p31_religion' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p31_religion IS NULL) AS nulls, (count(*) FILTER (WHERE p31_religion IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'p37_alfabet' AS column_name, count(*) AS rows, count(*) FILTER (WHERE p37_alfabet IS NULL) AS nulls, (count(*) FILTER (WHERE p37_alfabet IS NULL)) / count(*) AS null_share FROM persons UNION ALL SELECT 'persons' AS table_name, 'depend_econ_deficit_hab' AS column_name, count(*) AS rows, count(*) FILTER (WHERE depend_econ_deficit_hab IS NULL) AS nulls, (count(*) FILTER (WHERE depend_econ_deficit_hab IS NULL)) / count(*) AS null_share FROM persons
