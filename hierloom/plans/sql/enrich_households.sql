-- enrich_households
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook),
terr AS (SELECT DISTINCT codigo, division, territorio FROM territories)
SELECT h.id_hogar AS id_hogar,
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
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(h.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(h.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(h.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM households h
