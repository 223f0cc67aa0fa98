SELECT source_id, id::VARCHAR AS record_id, identificacao.lotacao AS unit_raw, identificacao.cargo AS job_raw,
    requerimento.nivel_rsc_pretendido AS level_raw
FROM applications
