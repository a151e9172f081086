-- quarantine_invalid_rows
WITH parsed AS (
  WITH l AS (
    SELECT linea, regexp_replace(regexp_replace(texto, '\r$', ''), '^\x{FEFF}', '') AS t
    FROM dictionary_lines
    WHERE archivo = 'codigos_ampliados.csv' AND linea > 1
  ),
  k AS (
    SELECT linea, t FROM l
    WHERE NOT regexp_matches(t, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
  ),
  p AS (
    SELECT linea,
      split_part(t, ';', 1) AS c1,
      CASE WHEN t LIKE '%;%' THEN split_part(t, ';', 2) END AS c2,
      CASE WHEN t LIKE '%;%;%' THEN regexp_extract(t, '^[^;]*;[^;]*;(.*)$', 1) END AS c3
    FROM k
  )
  SELECT linea,
    regexp_replace(regexp_replace(c1, '\p{Cf}', '', 'g'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campo,
    regexp_replace(regexp_replace(c2, '\p{Cf}', '', 'g'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS codigo,
    regexp_replace(c3, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS descripcion
  FROM p
),
entries AS (SELECT campo, codigo FROM codebook UNION SELECT campo, codigo FROM parsed),
ranges AS (
  SELECT campo, split_part(codigo, ':', 1)::BIGINT AS low, split_part(codigo, ':', 2)::BIGINT AS high
  FROM entries WHERE regexp_full_match(codigo, '[0-9]+:[0-9]+')
),
places AS (
  SELECT CASE division WHEN 'Región' THEN 'region' WHEN 'Provincia' THEN 'provincia' ELSE 'comuna' END AS c, codigo FROM territories
),
d AS (SELECT row_number() OVER () AS n, * FROM dwellings),
h AS (SELECT row_number() OVER () AS n, * FROM households),
p AS (SELECT row_number() OVER () AS n, * FROM persons),
ids AS (
  SELECT 'dwellings' AS table_name, n, id_vivienda, NULL::BIGINT AS id_hogar, NULL::BIGINT AS id_persona FROM d
  UNION ALL SELECT 'households', n, id_vivienda, id_hogar, NULL FROM h
  UNION ALL SELECT 'persons', n, id_vivienda, id_hogar, id_persona FROM p
),
cells AS (
  SELECT 'dwellings' AS table_name, n, c, v FROM d UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE n)))
  UNION ALL SELECT 'households', n, c, v FROM h UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE n)))
  UNION ALL SELECT 'persons', n, c, v FROM p UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE n)))
),
found AS (SELECT DISTINCT table_name, c, v FROM cells),
invalid AS (
  SELECT table_name, c, v FROM found
  WHERE (c LIKE 'id\_%' ESCAPE '\' AND v IS NULL)
     OR (v IS NOT NULL AND c IN ('region', 'provincia', 'comuna')
         AND NOT EXISTS (SELECT 1 FROM places WHERE places.c = found.c AND places.codigo = found.v::VARCHAR))
     OR (v IS NOT NULL AND c IN (SELECT campo FROM entries)
         AND NOT EXISTS (SELECT 1 FROM entries WHERE campo = found.c AND codigo = found.v::VARCHAR)
         AND NOT EXISTS (SELECT 1 FROM ranges WHERE campo = found.c AND found.v BETWEEN low AND high))
)
SELECT ids.table_name, id_vivienda, id_hogar, id_persona, list(cells.c ORDER BY cells.c) AS invalid_columns
FROM cells
JOIN invalid ON cells.table_name = invalid.table_name AND cells.c = invalid.c AND cells.v IS NOT DISTINCT FROM invalid.v
JOIN ids ON ids.table_name = cells.table_name AND ids.n = cells.n
GROUP BY ids.table_name, ids.n, id_vivienda, id_hogar, id_persona
