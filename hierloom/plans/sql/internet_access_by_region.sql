-- internet_access_by_region
WITH terr AS (SELECT DISTINCT codigo, division, territorio FROM territories),
hw AS (SELECT id_hogar, id_vivienda, region, provincia, comuna, tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija, p15e_serv_internet_movil, tipologia_hogar FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda, id_hogar ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p12_tenencia_viv ASC NULLS FIRST, p13_comb_cocina ASC NULLS FIRST, p14_comb_calefaccion ASC NULLS FIRST, p15a_serv_tel_movil ASC NULLS FIRST, p15b_serv_compu ASC NULLS FIRST, p15d_serv_internet_fija ASC NULLS FIRST, p15e_serv_internet_movil ASC NULLS FIRST, tipologia_hogar ASC NULLS FIRST) AS rn__ FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL) WHERE rn__ = 1),
hl AS (SELECT h.*, struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(h.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(h.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(h.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM hw h)
SELECT ubicacion.region AS region, count(*) AS households, count(*) FILTER (WHERE p15d_serv_internet_fija = 1) AS fixed, count(*) FILTER (WHERE p15e_serv_internet_movil = 1) AS mobile, count(*) FILTER (WHERE p15d_serv_internet_fija = 1 OR p15e_serv_internet_movil = 1) AS any_internet, (count(*) FILTER (WHERE p15d_serv_internet_fija = 1 OR p15e_serv_internet_movil = 1)) / count(*) AS share_any FROM hl GROUP BY 1
