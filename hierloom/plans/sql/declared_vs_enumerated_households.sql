-- declared_vs_enumerated_households
WITH dw AS (SELECT id_vivienda, region, provincia, comuna, tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p2_tipo_vivienda ASC NULLS FIRST, p3a_estado_ocupacion ASC NULLS FIRST, p3b_estado_ocupacion ASC NULLS FIRST, p6_fuente_agua ASC NULLS FIRST, p8_serv_hig ASC NULLS FIRST, p10_basura ASC NULLS FIRST, cant_per ASC NULLS FIRST, cant_hog ASC NULLS FIRST, indice_hacinamiento ASC NULLS FIRST) AS rn__ FROM dwellings WHERE TRUE) WHERE rn__ = 1)
SELECT d.id_vivienda, COALESCE(d.cant_hog, 0) AS declared, COALESCE(e.n, 0) AS enumerated FROM dw d LEFT JOIN (
SELECT id_vivienda, count(DISTINCT id_hogar) AS n FROM households WHERE id_hogar IS NOT NULL GROUP BY 1) e ON d.id_vivienda = e.id_vivienda WHERE COALESCE(d.cant_hog, 0) <> COALESCE(e.n, 0)
