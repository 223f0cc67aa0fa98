WITH counted AS {{facts}}, staff AS {{load_roster}}
SELECT * FROM {{unit_table}}
