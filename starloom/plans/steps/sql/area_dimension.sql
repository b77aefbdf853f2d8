SELECT row_number() OVER (ORDER BY territorio) AS ids_area, territorio AS nome_area
FROM ${area_calls}
GROUP BY territorio
