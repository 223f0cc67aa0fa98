SELECT release_id, file_name, count(numbers['taxa_deferimento']) AS checked,
    count(*) FILTER (numbers['taxa_deferimento'] NOT BETWEEN 0 AND 100) AS violations,
    violations = 0 AS passed
FROM {{check_required_files}} LEFT JOIN {{csv_rows}} USING (release_id, file_name)
WHERE file_name LIKE 'agg%.csv'
GROUP BY release_id, file_name
