WITH RECURSIVE pointers AS (
    SELECT lower(trim(originale, ' ')) AS place, min(lower(trim(corretto, ' '))) AS target
    FROM man_mapping_province
    WHERE originale IS NOT NULL
    GROUP BY ALL
),
official AS (
    SELECT lower(trim(provincia, ' ')) AS place, min(provincia) AS provincia FROM province_italiane GROUP BY ALL
),
walk (originale, place, visited) AS (
    SELECT place, place, []::VARCHAR[] FROM pointers
    UNION ALL
    SELECT originale, target, list_append(visited, place)
    FROM walk
    JOIN pointers USING (place)
    WHERE target IS NOT NULL AND NOT list_contains(visited, place) AND place NOT IN (SELECT place FROM official)
),
ends AS (SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY originale))
SELECT originale,
       CASE
           WHEN provincia IS NOT NULL THEN 'resolved' WHEN list_contains(visited, place) THEN 'cycle'
           ELSE 'dead_end'
       END AS status,
       provincia, if(status = 'cycle', NULL, len(visited))::INT AS hops,
       (SELECT count(*) FROM ${typed_places} WHERE typed = originale) AS n_answers
FROM ends
LEFT JOIN official USING (place)
