-- territory_lint
WITH lv AS (SELECT codigo, count(DISTINCT division) AS levels FROM territories GROUP BY codigo)
SELECT codigo, CAST(NULL AS VARCHAR) AS division, 'multi_level' AS issue, levels FROM lv WHERE levels > 1
UNION ALL SELECT t.codigo, t.division, 'repeated', lv.levels FROM (SELECT codigo, division FROM territories GROUP BY 1, 2 HAVING count(*) > 1) t JOIN lv USING (codigo)
