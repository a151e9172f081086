-- build_territory_lookup
SELECT DISTINCT division, codigo, territorio FROM territories
