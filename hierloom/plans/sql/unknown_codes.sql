-- unknown_codes
SELECT * FROM (SELECT 'dwellings' AS table_name, 'tipo_operativo' AS campo, CAST(tipo_operativo AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE tipo_operativo IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p2_tipo_vivienda' AS campo, CAST(p2_tipo_vivienda AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p2_tipo_vivienda IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p3a_estado_ocupacion' AS campo, CAST(p3a_estado_ocupacion AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p3a_estado_ocupacion IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p3b_estado_ocupacion' AS campo, CAST(p3b_estado_ocupacion AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p3b_estado_ocupacion IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p6_fuente_agua' AS campo, CAST(p6_fuente_agua AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p6_fuente_agua IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p8_serv_hig' AS campo, CAST(p8_serv_hig AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p8_serv_hig IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'p10_basura' AS campo, CAST(p10_basura AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE p10_basura IS NOT NULL GROUP BY 3 UNION ALL SELECT 'dwellings' AS table_name, 'indice_hacinamiento' AS campo, CAST(indice_hacinamiento AS VARCHAR) AS codigo, count(*) AS rows FROM dwellings WHERE indice_hacinamiento IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'tipo_operativo' AS campo, CAST(tipo_operativo AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE tipo_operativo IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p12_tenencia_viv' AS campo, CAST(p12_tenencia_viv AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p12_tenencia_viv IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p13_comb_cocina' AS campo, CAST(p13_comb_cocina AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p13_comb_cocina IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p14_comb_calefaccion' AS campo, CAST(p14_comb_calefaccion AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p14_comb_calefaccion IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p15a_serv_tel_movil' AS campo, CAST(p15a_serv_tel_movil AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p15a_serv_tel_movil IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p15b_serv_compu' AS campo, CAST(p15b_serv_compu AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p15b_serv_compu IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p15d_serv_internet_fija' AS campo, CAST(p15d_serv_internet_fija AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p15d_serv_internet_fija IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'p15e_serv_internet_movil' AS campo, CAST(p15e_serv_internet_movil AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE p15e_serv_internet_movil IS NOT NULL GROUP BY 3 UNION ALL SELECT 'households' AS table_name, 'tipologia_hogar' AS campo, CAST(tipologia_hogar AS VARCHAR) AS codigo, count(*) AS rows FROM households WHERE tipologia_hogar IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'tipo_operativo' AS campo, CAST(tipo_operativo AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE tipo_operativo IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'parentesco' AS campo, CAST(parentesco AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE parentesco IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'sexo' AS campo, CAST(sexo AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE sexo IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'edad' AS campo, CAST(edad AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE edad IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'p23_est_civil' AS campo, CAST(p23_est_civil AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE p23_est_civil IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'p25_lug_nacimiento_rec' AS campo, CAST(p25_lug_nacimiento_rec AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE p25_lug_nacimiento_rec IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'p27_nacionalidad' AS campo, CAST(p27_nacionalidad AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE p27_nacionalidad IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'p31_religion' AS campo, CAST(p31_religion AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE p31_religion IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'p37_alfabet' AS campo, CAST(p37_alfabet AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE p37_alfabet IS NOT NULL GROUP BY 3 UNION ALL SELECT 'persons' AS table_name, 'depend_econ_deficit_hab' AS campo, CAST(depend_econ_deficit_hab AS VARCHAR) AS codigo, count(*) AS rows FROM persons WHERE depend_econ_deficit_hab IS NOT NULL GROUP BY 3) u WHERE NOT EXISTS (SELECT 1 FROM codebook c WHERE c.campo = u.campo AND c.codigo = u.codigo)
