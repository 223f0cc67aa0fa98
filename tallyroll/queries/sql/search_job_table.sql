SELECT term_no, source_id, job, job_class, records, population, adoption_pct
FROM (VALUES (1, 'técnico'), (2, 'tecnico'), (3, 'classe c'), (4, '%'), (5, '')) terms(term_no, term)
JOIN {{job_adoption}} ON contains(lower(job), term) OR contains(lower(job_class), term)
