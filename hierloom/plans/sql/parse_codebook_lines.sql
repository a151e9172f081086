-- parse_codebook_lines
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
