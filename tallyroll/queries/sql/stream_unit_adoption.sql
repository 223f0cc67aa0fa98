SELECT * EXCLUDE position FROM {{unit_adoption}}
