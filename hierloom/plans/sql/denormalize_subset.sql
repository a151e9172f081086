-- denormalize_subset
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook),
terr AS (SELECT DISTINCT codigo, division, territorio FROM territories),
dw AS (SELECT id_vivienda, region, provincia, comuna, tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p2_tipo_vivienda ASC NULLS FIRST, p3a_estado_ocupacion ASC NULLS FIRST, p3b_estado_ocupacion ASC NULLS FIRST, p6_fuente_agua ASC NULLS FIRST, p8_serv_hig ASC NULLS FIRST, p10_basura ASC NULLS FIRST, cant_per ASC NULLS FIRST, cant_hog ASC NULLS FIRST, indice_hacinamiento ASC NULLS FIRST) AS rn__ FROM (SELECT * FROM dwellings WHERE tipo_operativo = 1) WHERE TRUE) WHERE rn__ = 1),
hw AS (SELECT id_hogar, id_vivienda, region, provincia, comuna, tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija, p15e_serv_internet_movil, tipologia_hogar FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda, id_hogar ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p12_tenencia_viv ASC NULLS FIRST, p13_comb_cocina ASC NULLS FIRST, p14_comb_calefaccion ASC NULLS FIRST, p15a_serv_tel_movil ASC NULLS FIRST, p15b_serv_compu ASC NULLS FIRST, p15d_serv_internet_fija ASC NULLS FIRST, p15e_serv_internet_movil ASC NULLS FIRST, tipologia_hogar ASC NULLS FIRST) AS rn__ FROM (SELECT * FROM households WHERE tipo_operativo = 1) WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL) WHERE rn__ = 1),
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
hwe AS (SELECT h.id_hogar AS id_hogar,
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
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(h.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(h.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(h.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM hw h),
pe AS (SELECT p.id_vivienda AS id_vivienda,
  p.id_hogar AS id_hogar,
  p.id_persona AS id_persona,
  p.region AS region,
  p.provincia AS provincia,
  p.comuna AS comuna,
  CASE WHEN p.tipo_operativo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'tipo_operativo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'tipo_operativo' AND codigo = CAST(p.tipo_operativo AS VARCHAR)), CAST(p.tipo_operativo AS VARCHAR)) END AS tipo_operativo,
  CASE WHEN p.parentesco IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'parentesco' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'parentesco' AND codigo = CAST(p.parentesco AS VARCHAR)), CAST(p.parentesco AS VARCHAR)) END AS parentesco,
  CASE WHEN p.sexo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'sexo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'sexo' AND codigo = CAST(p.sexo AS VARCHAR)), CAST(p.sexo AS VARCHAR)) END AS sexo,
  CASE WHEN p.edad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'edad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = CAST(p.edad AS VARCHAR)), CAST(p.edad AS VARCHAR)) END AS edad,
  CASE WHEN p.p23_est_civil IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p23_est_civil' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p23_est_civil' AND codigo = CAST(p.p23_est_civil AS VARCHAR)), CAST(p.p23_est_civil AS VARCHAR)) END AS p23_est_civil,
  CASE WHEN p.p25_lug_nacimiento_rec IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p25_lug_nacimiento_rec' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p25_lug_nacimiento_rec' AND codigo = CAST(p.p25_lug_nacimiento_rec AS VARCHAR)), CAST(p.p25_lug_nacimiento_rec AS VARCHAR)) END AS p25_lug_nacimiento_rec,
  CASE WHEN p.p27_nacionalidad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p27_nacionalidad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p27_nacionalidad' AND codigo = CAST(p.p27_nacionalidad AS VARCHAR)), CAST(p.p27_nacionalidad AS VARCHAR)) END AS p27_nacionalidad,
  CASE WHEN p.p31_religion IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p31_religion' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p31_religion' AND codigo = CAST(p.p31_religion AS VARCHAR)), CAST(p.p31_religion AS VARCHAR)) END AS p31_religion,
  CASE WHEN p.p37_alfabet IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p37_alfabet' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p37_alfabet' AND codigo = CAST(p.p37_alfabet AS VARCHAR)), CAST(p.p37_alfabet AS VARCHAR)) END AS p37_alfabet,
  CASE WHEN p.depend_econ_deficit_hab IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'depend_econ_deficit_hab' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'depend_econ_deficit_hab' AND codigo = CAST(p.depend_econ_deficit_hab AS VARCHAR)), CAST(p.depend_econ_deficit_hab AS VARCHAR)) END AS depend_econ_deficit_hab,
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(p.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(p.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(p.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM (SELECT * FROM persons WHERE tipo_operativo = 1) p WHERE p.id_vivienda IS NOT NULL AND p.id_hogar IS NOT NULL AND p.id_persona IS NOT NULL)
SELECT
  pe.id_vivienda AS id_vivienda,
  pe.id_hogar AS id_hogar,
  pe.id_persona AS id_persona,
  pe.tipo_operativo AS tipo_operativo,
  pe.parentesco AS parentesco,
  pe.sexo AS sexo,
  CASE WHEN pe.edad IS NULL THEN NULL WHEN pe.edad = (SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = '-66') THEN -1 ELSE CAST(pe.edad AS BIGINT) END AS edad,
  pe.p23_est_civil AS p23_est_civil,
  pe.p25_lug_nacimiento_rec AS p25_lug_nacimiento_rec,
  pe.p27_nacionalidad AS p27_nacionalidad,
  pe.p31_religion AS p31_religion,
  pe.p37_alfabet AS p37_alfabet,
  pe.depend_econ_deficit_hab AS depend_econ_deficit_hab,
  pe.ubicacion AS ubicacion,
  (hwe.id_hogar IS NOT NULL) AS has_hogar,
  hwe.tipo_operativo AS hogar_tipo_operativo,
  hwe.p12_tenencia_viv AS hogar_p12_tenencia_viv,
  hwe.p13_comb_cocina AS hogar_p13_comb_cocina,
  hwe.p14_comb_calefaccion AS hogar_p14_comb_calefaccion,
  hwe.p15a_serv_tel_movil AS hogar_p15a_serv_tel_movil,
  hwe.p15b_serv_compu AS hogar_p15b_serv_compu,
  hwe.p15d_serv_internet_fija AS hogar_p15d_serv_internet_fija,
  hwe.p15e_serv_internet_movil AS hogar_p15e_serv_internet_movil,
  hwe.tipologia_hogar AS hogar_tipologia_hogar,
  hwe.ubicacion AS hogar_ubicacion,
  (dwe.id_vivienda IS NOT NULL) AS has_vivienda,
  dwe.tipo_operativo AS hogar_vivienda_tipo_operativo,
  dwe.p2_tipo_vivienda AS hogar_vivienda_p2_tipo_vivienda,
  dwe.p3a_estado_ocupacion AS hogar_vivienda_p3a_estado_ocupacion,
  dwe.p3b_estado_ocupacion AS hogar_vivienda_p3b_estado_ocupacion,
  dwe.p6_fuente_agua AS hogar_vivienda_p6_fuente_agua,
  dwe.p8_serv_hig AS hogar_vivienda_p8_serv_hig,
  dwe.p10_basura AS hogar_vivienda_p10_basura,
  dwe.cant_per AS hogar_vivienda_cant_per,
  CASE WHEN dwe.id_vivienda IS NULL THEN NULL ELSE COALESCE(NULLIF(dwe.cant_hog, 0), -1) END AS hogar_vivienda_cant_hog,
  dwe.indice_hacinamiento AS hogar_vivienda_indice_hacinamiento,
  dwe.ubicacion AS hogar_vivienda_ubicacion
FROM pe
LEFT JOIN hwe ON pe.id_vivienda = hwe.id_vivienda AND pe.id_hogar = hwe.id_hogar
LEFT JOIN dwe ON hwe.id_vivienda = dwe.id_vivienda
