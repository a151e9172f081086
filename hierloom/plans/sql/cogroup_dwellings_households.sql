-- cogroup_dwellings_households
SELECT COALESCE(d.id_vivienda, h.id_vivienda) AS id_vivienda, COALESCE(d.n, 0) AS n_dwellings, COALESCE(h.n, 0) AS n_households FROM (SELECT id_vivienda, count(*) AS n FROM dwellings GROUP BY 1) d FULL OUTER JOIN (SELECT id_vivienda, count(*) AS n FROM households GROUP BY 1) h ON d.id_vivienda IS NOT DISTINCT FROM h.id_vivienda
