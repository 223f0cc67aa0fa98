WITH null_words AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'null'
    ])
),
raw_rows AS (
    SELECT source_id,
        if(campus NOT IN (FROM null_words), campus, 'nan') AS unit_raw,
        if(cargo NOT IN (FROM null_words), cargo, 'nan') AS job_raw,
        '' AS level_raw
    FROM roster
)
SELECT source_id, unit, unit_type, job, job_class FROM {{cleaned_rows}}
