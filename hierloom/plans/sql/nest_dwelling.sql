-- nest_dwelling
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook),
terr AS (SELECT DISTINCT codigo, division, territorio FROM territories),
dw AS (SELECT id_vivienda, region, provincia, comuna, tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p2_tipo_vivienda ASC NULLS FIRST, p3a_estado_ocupacion ASC NULLS FIRST, p3b_estado_ocupacion ASC NULLS FIRST, p6_fuente_agua ASC NULLS FIRST, p8_serv_hig ASC NULLS FIRST, p10_basura ASC NULLS FIRST, cant_per ASC NULLS FIRST, cant_hog ASC NULLS FIRST, indice_hacinamiento ASC NULLS FIRST) AS rn__ FROM dwellings WHERE TRUE) WHERE rn__ = 1),
dwe AS (SELECT d.id_vivienda AS id_vivienda,
  d.region AS region,
  d.provincia AS provincia,
  d.comuna AS comuna,
  CASE WHEN d.tipo_operativo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'tipo_operativo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'tipo_operativo' AND codigo = CAST(d.tipo_operativo AS VARCHAR)), CAST(d.tipo_operativo AS VARCHAR)) END AS tipo_operativo,
  CASE WHEN d.p2_tipo_vivienda IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p2_tipo_vivienda' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p2_tipo_vivienda' AND codigo = CAST(d.p2_tipo_vivienda AS VARCHAR)), CAST(d.p2_tipo_vivienda AS VARCHAR)) END AS p2_tipo_vivienda,
  CASE WHEN d.p3a_estado_ocupacion IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p3a_estado_ocupacion' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p3a_estado_ocupacion' AND codigo = CAST(d.p3a_estado_ocupacion AS VARCHAR)), CAST(d.p3a_estado_ocupacion AS VARCHAR)) END AS p3a_estado_ocupacion,
  CASE WHEN d.p3b_estado_ocupacion IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p3b_estado_ocupacion' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p3b_estado_ocupacion' AND codigo = CAST(d.p3b_estado_ocupacion AS VARCHAR)), CAST(d.p3b_estado_ocupacion AS VARCHAR)) END AS p3b_estado_ocupacion,
  CASE WHEN d.p6_fuente_agua IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p6_fuente_agua' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p6_fuente_agua' AND codigo = CAST(d.p6_fuente_agua AS VARCHAR)), CAST(d.p6_fuente_agua AS VARCHAR)) END AS p6_fuente_agua,
  CASE WHEN d.p8_serv_hig IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p8_serv_hig' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p8_serv_hig' AND codigo = CAST(d.p8_serv_hig AS VARCHAR)), CAST(d.p8_serv_hig AS VARCHAR)) END AS p8_serv_hig,
  CASE WHEN d.p10_basura IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p10_basura' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p10_basura' AND codigo = CAST(d.p10_basura AS VARCHAR)), CAST(d.p10_basura AS VARCHAR)) END AS p10_basura,
  d.cant_per AS cant_per,
  d.cant_hog AS cant_hog,
  CASE WHEN d.indice_hacinamiento IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'indice_hacinamiento' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'indice_hacinamiento' AND codigo = CAST(d.indice_hacinamiento AS VARCHAR)), CAST(d.indice_hacinamiento AS VARCHAR)) END AS indice_hacinamiento,
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(d.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(d.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(d.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM dw d),
he AS (SELECT h.id_hogar AS id_hogar,
  h.id_vivienda AS id_vivienda,
  h.region AS region,
  h.provincia AS provincia,
  h.comuna AS comuna,
  CASE WHEN h.tipo_operativo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'tipo_operativo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'tipo_operativo' AND codigo = CAST(h.tipo_operativo AS VARCHAR)), CAST(h.tipo_operativo AS VARCHAR)) END AS tipo_operativo,
  CASE WHEN h.p12_tenencia_viv IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p12_tenencia_viv' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p12_tenencia_viv' AND codigo = CAST(h.p12_tenencia_viv AS VARCHAR)), CAST(h.p12_tenencia_viv AS VARCHAR)) END AS p12_tenencia_viv,
  CASE WHEN h.p13_comb_cocina IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p13_comb_cocina' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p13_comb_cocina' AND codigo = CAST(h.p13_comb_cocina AS VARCHAR)), CAST(h.p13_comb_cocina AS VARCHAR)) END AS p13_comb_cocina,
  CASE WHEN h.p14_comb_calefaccion IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p14_comb_calefaccion' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p14_comb_calefaccion' AND codigo = CAST(h.p14_comb_calefaccion AS VARCHAR)), CAST(h.p14_comb_calefaccion AS VARCHAR)) END AS p14_comb_calefaccion,
  CASE WHEN h.p15a_serv_tel_movil IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p15a_serv_tel_movil' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p15a_serv_tel_movil' AND codigo = CAST(h.p15a_serv_tel_movil AS VARCHAR)), CAST(h.p15a_serv_tel_movil AS VARCHAR)) END AS p15a_serv_tel_movil,
  CASE WHEN h.p15b_serv_compu IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p15b_serv_compu' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p15b_serv_compu' AND codigo = CAST(h.p15b_serv_compu AS VARCHAR)), CAST(h.p15b_serv_compu AS VARCHAR)) END AS p15b_serv_compu,
  CASE WHEN h.p15d_serv_internet_fija IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p15d_serv_internet_fija' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p15d_serv_internet_fija' AND codigo = CAST(h.p15d_serv_internet_fija AS VARCHAR)), CAST(h.p15d_serv_internet_fija AS VARCHAR)) END AS p15d_serv_internet_fija,
  CASE WHEN h.p15e_serv_internet_movil IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p15e_serv_internet_movil' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p15e_serv_internet_movil' AND codigo = CAST(h.p15e_serv_internet_movil AS VARCHAR)), CAST(h.p15e_serv_internet_movil AS VARCHAR)) END AS p15e_serv_internet_movil,
  CASE WHEN h.tipologia_hogar IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'tipologia_hogar' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'tipologia_hogar' AND codigo = CAST(h.tipologia_hogar AS VARCHAR)), CAST(h.tipologia_hogar AS VARCHAR)) END AS tipologia_hogar,
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(h.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(h.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(h.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM households h WHERE h.id_vivienda IS NOT NULL AND h.id_hogar IS NOT NULL)
SELECT he.id_hogar AS id_hogar, he.id_vivienda AS id_vivienda, he.region AS region, he.provincia AS provincia, he.comuna AS comuna, he.tipo_operativo AS tipo_operativo, he.p12_tenencia_viv AS p12_tenencia_viv, he.p13_comb_cocina AS p13_comb_cocina, he.p14_comb_calefaccion AS p14_comb_calefaccion, he.p15a_serv_tel_movil AS p15a_serv_tel_movil, he.p15b_serv_compu AS p15b_serv_compu, he.p15d_serv_internet_fija AS p15d_serv_internet_fija, he.p15e_serv_internet_movil AS p15e_serv_internet_movil, he.tipologia_hogar AS tipologia_hogar, he.ubicacion AS ubicacion, (dwe.id_vivienda IS NOT NULL) AS has_vivienda, dwe.id_vivienda AS vivienda_id_vivienda, dwe.region AS vivienda_region, dwe.provincia AS vivienda_provincia, dwe.comuna AS vivienda_comuna, dwe.tipo_operativo AS vivienda_tipo_operativo, dwe.p2_tipo_vivienda AS vivienda_p2_tipo_vivienda, dwe.p3a_estado_ocupacion AS vivienda_p3a_estado_ocupacion, dwe.p3b_estado_ocupacion AS vivienda_p3b_estado_ocupacion, dwe.p6_fuente_agua AS vivienda_p6_fuente_agua, dwe.p8_serv_hig AS vivienda_p8_serv_hig, dwe.p10_basura AS vivienda_p10_basura, dwe.cant_per AS vivienda_cant_per, dwe.cant_hog AS vivienda_cant_hog, dwe.indice_hacinamiento AS vivienda_indice_hacinamiento, dwe.ubicacion AS vivienda_ubicacion FROM he LEFT JOIN dwe ON he.id_vivienda = dwe.id_vivienda
