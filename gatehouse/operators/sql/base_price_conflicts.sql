-- uses: _offered_types
SELECT name, list_sort(list(DISTINCT price) FILTER (WHERE price IS NOT NULL)) AS prices, count(DISTINCT event_id) AS events
FROM _offered_types WHERE name IS NOT NULL GROUP BY name
HAVING len(list_sort(list(DISTINCT price) FILTER (WHERE price IS NOT NULL))) > 1
