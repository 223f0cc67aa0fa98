-- The rows of `raw_rows`, which has unit_raw, job_raw and level_raw, with all their categories.
WITH unit_codes AS (
    SELECT unit_raw,
        upper(regexp_replace(unit_raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS code,
        CASE
            WHEN coalesce(unit_raw, '') = '' THEN 'Não Informado'
            WHEN code IN ('', '-', 'NAN') THEN 'Outro'
            WHEN contains(code, '/')
                THEN regexp_replace(split_part(code, '/', 2), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            WHEN code IN ('AUDGE', 'COGLEG') THEN 'RE'
            ELSE code
        END AS unit
    FROM (SELECT DISTINCT unit_raw FROM raw_rows)
),
job_titles AS (
    SELECT job_raw,
        regexp_replace(job_raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .regexp_replace('[\pZ\t-\r\x85]*\([^)]*\)[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*\p{Nd}+', '', 'g')
            .regexp_replace('[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*\p{Nd}+$', '')
            .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .regexp_extract_all('\pL+|\PL+')
            .list_transform(lambda run: upper(run[1]) || lower(run[2:])) AS runs,
        if(coalesce(job_raw, '') = '', 'Não Informado', coalesce(array_to_string(runs, ''), '')) AS title
    FROM (SELECT DISTINCT job_raw FROM raw_rows)
),
job_names AS (
    SELECT job_raw, title,
        list_reduce(terms, lambda text, term: [regexp_replace(text[1], term[1], term[2], 'gi')], [title])[1] AS job,
        CASE
            WHEN coalesce(job_raw, '') = '' THEN 'Não Informado'
            WHEN contains(job_raw, '7014') THEN 'Classe C'
            WHEN contains(job_raw, '7012') THEN 'Classe D'
            WHEN regexp_matches(job_raw, '7010|6470|PCMED') THEN 'Classe E'
            ELSE 'Classe D'
        END AS job_class
    FROM (SELECT *, {{job_terms}} AS terms FROM job_titles)
),
level_labels AS (
    SELECT level_raw,
        if(
            coalesce(level_raw, '') = '',
            'RSC-III',
            upper(regexp_replace(level_raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        ) AS tidy,
        coalesce(
            'RSC-' || list_filter(['VI', 'V', 'IV', 'III', 'II', 'I'], lambda n: contains(tidy, n))[1], tidy
        ) AS level,
        coalesce(
            'RSC-' || list_filter(
                regexp_extract_all(tidy, '[\pL\p{Nd}]+'), lambda n: n IN ('I', 'II', 'III', 'IV', 'V', 'VI')
            )[1],
            tidy
        ) AS strict_level
    FROM (SELECT DISTINCT level_raw FROM raw_rows)
)
SELECT r.*, unit,
    CASE
        WHEN unit = 'RE' THEN 'Reitoria'
        WHEN unit IN ('CNAT', 'ZN', 'ZL', 'CH', 'CAL', 'CTM') THEN 'Capital'
        WHEN upper(unit) IN ('-', 'NAN', 'OUTRO', 'NÃO INFORMADO') THEN 'Outro'
        ELSE 'Interior'
    END AS unit_type,
    title, job, job_class, level, strict_level
FROM raw_rows r
JOIN unit_codes u ON r.unit_raw IS NOT DISTINCT FROM u.unit_raw
JOIN job_names j ON r.job_raw IS NOT DISTINCT FROM j.job_raw
JOIN level_labels l ON r.level_raw IS NOT DISTINCT FROM l.level_raw
