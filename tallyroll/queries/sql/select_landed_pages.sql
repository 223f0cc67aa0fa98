SELECT source_id, run_at, page_no, attempts, fetch_id, shape, records, declared FROM {{page_answers}}
