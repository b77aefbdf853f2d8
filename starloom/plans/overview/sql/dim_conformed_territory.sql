WITH folded AS (SELECT table_name, coalesce(upper(trim(territorio, ' ')), '') AS label FROM ${statistical_rows})
SELECT row_number() OVER (ORDER BY label) AS ids_territorio, label AS territorio,
       count(DISTINCT table_name)::INT AS n_tables, count(*) AS n_rows
FROM folded
WHERE label <> ''
GROUP BY label
UNION ALL
SELECT -1, 'Valore fittizio', count(DISTINCT table_name)::INT, count(*) FROM folded WHERE label = ''
