SELECT source_id, job, job_class, records,
    row_number() OVER (PARTITION BY source_id ORDER BY icu_sort_key(job, 'pt'), records DESC, job, job_class)
        AS position
FROM {{job_adoption}}
