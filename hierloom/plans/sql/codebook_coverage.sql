-- codebook_coverage
WITH u AS (SELECT 'tipo_operativo' AS campo, COALESCE(CAST(tipo_operativo AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p2_tipo_vivienda' AS campo, COALESCE(CAST(p2_tipo_vivienda AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p3a_estado_ocupacion' AS campo, COALESCE(CAST(p3a_estado_ocupacion AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p3b_estado_ocupacion' AS campo, COALESCE(CAST(p3b_estado_ocupacion AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p6_fuente_agua' AS campo, COALESCE(CAST(p6_fuente_agua AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p8_serv_hig' AS campo, COALESCE(CAST(p8_serv_hig AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'p10_basura' AS campo, COALESCE(CAST(p10_basura AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'indice_hacinamiento' AS campo, COALESCE(CAST(indice_hacinamiento AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM dwellings GROUP BY 2 UNION ALL SELECT 'tipo_operativo' AS campo, COALESCE(CAST(tipo_operativo AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p12_tenencia_viv' AS campo, COALESCE(CAST(p12_tenencia_viv AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p13_comb_cocina' AS campo, COALESCE(CAST(p13_comb_cocina AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p14_comb_calefaccion' AS campo, COALESCE(CAST(p14_comb_calefaccion AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p15a_serv_tel_movil' AS campo, COALESCE(CAST(p15a_serv_tel_movil AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p15b_serv_compu' AS campo, COALESCE(CAST(p15b_serv_compu AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p15d_serv_internet_fija' AS campo, COALESCE(CAST(p15d_serv_internet_fija AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'p15e_serv_internet_movil' AS campo, COALESCE(CAST(p15e_serv_internet_movil AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'tipologia_hogar' AS campo, COALESCE(CAST(tipologia_hogar AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM households GROUP BY 2 UNION ALL SELECT 'tipo_operativo' AS campo, COALESCE(CAST(tipo_operativo AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'parentesco' AS campo, COALESCE(CAST(parentesco AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'sexo' AS campo, COALESCE(CAST(sexo AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'edad' AS campo, COALESCE(CAST(edad AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'p23_est_civil' AS campo, COALESCE(CAST(p23_est_civil AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'p25_lug_nacimiento_rec' AS campo, COALESCE(CAST(p25_lug_nacimiento_rec AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'p27_nacionalidad' AS campo, COALESCE(CAST(p27_nacionalidad AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'p31_religion' AS campo, COALESCE(CAST(p31_religion AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'p37_alfabet' AS campo, COALESCE(CAST(p37_alfabet AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2 UNION ALL SELECT 'depend_econ_deficit_hab' AS campo, COALESCE(CAST(depend_econ_deficit_hab AS VARCHAR), 'NA') AS codigo, count(*) AS n FROM persons GROUP BY 2)
SELECT c.campo, c.codigo, COALESCE((SELECT sum(n) FROM u WHERE u.campo = c.campo AND u.codigo = c.codigo), 0) AS uses FROM (SELECT DISTINCT campo, codigo FROM codebook) c
