-- resolve_person_territory
WITH terr AS (SELECT DISTINCT codigo, division, territorio FROM territories)
SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.region, p.provincia, p.comuna, struct_pack(region := COALESCE((SELECT territorio FROM terr WHERE division = 'Región' AND codigo = CAST(p.region AS VARCHAR)), 'S/I'), provincia := COALESCE((SELECT territorio FROM terr WHERE division = 'Provincia' AND codigo = CAST(p.provincia AS VARCHAR)), 'S/I'), comuna := COALESCE((SELECT territorio FROM terr WHERE division = 'Comuna' AND codigo = CAST(p.comuna AS VARCHAR)), 'S/I')) AS ubicacion FROM persons p
