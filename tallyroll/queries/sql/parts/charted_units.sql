-- Under each unit-type filter, the units of that type, or all units when the filter matches none.
SELECT * EXCLUDE (position, types)
FROM (
    SELECT *, unnest(['', 'Reitoria', 'Capital', 'Interior']) AS type_filter
    FROM (SELECT *, list(DISTINCT unit_type) OVER (PARTITION BY source_id) AS types FROM {{unit_adoption}})
)
WHERE unit_type = type_filter OR NOT list_contains(types, type_filter)
