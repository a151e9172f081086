-- basic_services_by_commune
WITH terr AS (SELECT DISTINCT codigo, division, territorio FROM territories),
dw AS (SELECT id_vivienda, region, provincia, comuna, tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p2_tipo_vivienda ASC NULLS FIRST, p3a_estado_ocupacion ASC NULLS FIRST, p3b_estado_ocupacion ASC NULLS FIRST, p6_fuente_agua ASC NULLS FIRST, p8_serv_hig ASC NULLS FIRST, p10_basura ASC NULLS FIRST, cant_per ASC NULLS FIRST, cant_hog ASC NULLS FIRST, indice_hacinamiento ASC NULLS FIRST) AS rn__ FROM dwellings WHERE TRUE) WHERE rn__ = 1),
dl AS (SELECT d.*, struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(d.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(d.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(d.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM dw d WHERE d.p3a_estado_ocupacion = 1)
SELECT ubicacion.comuna AS comuna, count(*) AS occupied, count(*) FILTER (WHERE p6_fuente_agua = 1) AS water_network, count(*) FILTER (WHERE p8_serv_hig IN (1, 2)) AS sewer, count(*) FILTER (WHERE p10_basura = 1) AS waste_collected FROM dl GROUP BY 1
