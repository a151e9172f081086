-- age_as_int
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook)
SELECT id_vivienda, id_hogar, id_persona, CASE WHEN edad IS NULL THEN NULL WHEN CASE WHEN p.edad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'edad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = CAST(p.edad AS VARCHAR)), CAST(p.edad AS VARCHAR)) END = (SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = '-66') THEN -1 ELSE CAST(CASE WHEN p.edad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'edad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = CAST(p.edad AS VARCHAR)), CAST(p.edad AS VARCHAR)) END AS BIGINT) END AS edad FROM persons p
