-- enrich_dwellings
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook),
terr AS (SELECT DISTINCT codigo, division, territorio FROM territories)
SELECT d.id_vivienda AS id_vivienda,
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
  struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(d.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(d.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(d.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM dwellings d
