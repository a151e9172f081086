-- decode_persons
WITH cb AS (SELECT DISTINCT campo, codigo, descripcion FROM codebook)
SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.region, p.provincia, p.comuna, CASE WHEN p.tipo_operativo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'tipo_operativo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'tipo_operativo' AND codigo = CAST(p.tipo_operativo AS VARCHAR)), CAST(p.tipo_operativo AS VARCHAR)) END AS tipo_operativo, CASE WHEN p.parentesco IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'parentesco' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'parentesco' AND codigo = CAST(p.parentesco AS VARCHAR)), CAST(p.parentesco AS VARCHAR)) END AS parentesco, CASE WHEN p.sexo IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'sexo' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'sexo' AND codigo = CAST(p.sexo AS VARCHAR)), CAST(p.sexo AS VARCHAR)) END AS sexo, CASE WHEN p.edad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'edad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'edad' AND codigo = CAST(p.edad AS VARCHAR)), CAST(p.edad AS VARCHAR)) END AS edad, CASE WHEN p.p23_est_civil IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p23_est_civil' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p23_est_civil' AND codigo = CAST(p.p23_est_civil AS VARCHAR)), CAST(p.p23_est_civil AS VARCHAR)) END AS p23_est_civil, CASE WHEN p.p25_lug_nacimiento_rec IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p25_lug_nacimiento_rec' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p25_lug_nacimiento_rec' AND codigo = CAST(p.p25_lug_nacimiento_rec AS VARCHAR)), CAST(p.p25_lug_nacimiento_rec AS VARCHAR)) END AS p25_lug_nacimiento_rec, CASE WHEN p.p27_nacionalidad IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p27_nacionalidad' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p27_nacionalidad' AND codigo = CAST(p.p27_nacionalidad AS VARCHAR)), CAST(p.p27_nacionalidad AS VARCHAR)) END AS p27_nacionalidad, CASE WHEN p.p31_religion IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p31_religion' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p31_religion' AND codigo = CAST(p.p31_religion AS VARCHAR)), CAST(p.p31_religion AS VARCHAR)) END AS p31_religion, CASE WHEN p.p37_alfabet IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'p37_alfabet' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'p37_alfabet' AND codigo = CAST(p.p37_alfabet AS VARCHAR)), CAST(p.p37_alfabet AS VARCHAR)) END AS p37_alfabet, CASE WHEN p.depend_econ_deficit_hab IS NULL THEN (SELECT NULLIF(descripcion, '') FROM cb WHERE campo = 'depend_econ_deficit_hab' AND codigo = 'NA') ELSE COALESCE((SELECT descripcion FROM cb WHERE campo = 'depend_econ_deficit_hab' AND codigo = CAST(p.depend_econ_deficit_hab AS VARCHAR)), CAST(p.depend_econ_deficit_hab AS VARCHAR)) END AS depend_econ_deficit_hab FROM persons p
