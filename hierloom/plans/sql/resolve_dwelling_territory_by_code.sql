-- resolve_dwelling_territory_by_code
WITH terr AS (SELECT DISTINCT codigo, division, territorio FROM territories),
bc AS (SELECT codigo, arg_min(territorio, CASE division WHEN 'Comuna' THEN 0 WHEN 'Provincia' THEN 1 WHEN 'Región' THEN 2 ELSE 3 END) AS name FROM terr GROUP BY codigo)
SELECT d.id_vivienda, COALESCE((SELECT name FROM bc WHERE codigo = CAST(d.region AS VARCHAR)), 'S/I') AS region_nombre, COALESCE((SELECT name FROM bc WHERE codigo = CAST(d.provincia AS VARCHAR)), 'S/I') AS provincia_nombre, COALESCE((SELECT name FROM bc WHERE codigo = CAST(d.comuna AS VARCHAR)), 'S/I') AS comuna_nombre FROM dwellings d
