-- parse_territory_lines
WITH l AS (
  SELECT linea, regexp_replace(texto, '\r$', '') AS t
  FROM dictionary_lines
  WHERE archivo = 'territorios_especificos.csv' AND linea > 1
),
k AS (
  SELECT linea, t FROM l
  WHERE NOT regexp_matches(t, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
),
f AS (
  SELECT linea,
    regexp_extract(t, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 1) AS f1,
    regexp_extract(t, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 2) AS f2
  FROM k
),
u AS (
  SELECT linea,
    CASE WHEN f1 LIKE '"%"' THEN replace(substr(f1, 2, length(f1) - 2), '""', '"') ELSE f1 END AS c,
    CASE WHEN f2 LIKE '"%"' THEN replace(substr(f2, 2, length(f2) - 2), '""', '"') ELSE f2 END AS n
  FROM f
)
SELECT linea,
  regexp_replace(c, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS codigo,
  n AS nombre
FROM u
