-- territory_mismatch
WITH hw AS (SELECT id_hogar, id_vivienda, region, provincia, comuna, tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija, p15e_serv_internet_movil, tipologia_hogar FROM (SELECT *, row_number() OVER (PARTITION BY id_vivienda, id_hogar ORDER BY region ASC NULLS FIRST, provincia ASC NULLS FIRST, comuna ASC NULLS FIRST, tipo_operativo ASC NULLS FIRST, p12_tenencia_viv ASC NULLS FIRST, p13_comb_cocina ASC NULLS FIRST, p14_comb_calefaccion ASC NULLS FIRST, p15a_serv_tel_movil ASC NULLS FIRST, p15b_serv_compu ASC NULLS FIRST, p15d_serv_internet_fija ASC NULLS FIRST, p15e_serv_internet_movil ASC NULLS FIRST, tipologia_hogar ASC NULLS FIRST) AS rn__ FROM households WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL) WHERE rn__ = 1)
SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.comuna AS person_comuna, hw.comuna AS household_comuna FROM persons p JOIN hw ON p.id_vivienda = hw.id_vivienda AND p.id_hogar = hw.id_hogar WHERE p.id_persona IS NOT NULL AND p.comuna IS DISTINCT FROM hw.comuna
