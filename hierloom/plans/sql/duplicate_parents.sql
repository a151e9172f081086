-- duplicate_parents
SELECT 'dwellings' AS table_name, id_vivienda, CAST(NULL AS BIGINT) AS id_hogar, count(*) AS rows, count(DISTINCT (id_vivienda, region, provincia, comuna, tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento)) AS versions FROM dwellings GROUP BY id_vivienda HAVING count(*) > 1
UNION ALL SELECT 'households', id_vivienda, id_hogar, count(*), count(DISTINCT (id_hogar, id_vivienda, region, provincia, comuna, tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija, p15e_serv_internet_movil, tipologia_hogar)) FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL GROUP BY id_vivienda, id_hogar HAVING count(*) > 1
