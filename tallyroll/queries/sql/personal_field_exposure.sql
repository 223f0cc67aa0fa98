SELECT source_id, path,
    regexp_matches(path, 'conclusao|documentos|introducao|nome|processo_anterior_id|requisitos|siape') AS denied,
    filled
FROM (
    SELECT source_id,
        count(id) AS "id",
        count(identificacao.nome) AS "identificacao.nome",
        count(identificacao.siape) AS "identificacao.siape",
        count(identificacao.lotacao) AS "identificacao.lotacao",
        count(identificacao.cargo) AS "identificacao.cargo",
        count(requerimento.nivel_rsc_pretendido) AS "requerimento.nivel_rsc_pretendido",
        count(processo_anterior_id) AS "processo_anterior_id",
        count(memorial.introducao) AS "memorial.introducao",
        count(memorial.requisitos) AS "memorial.requisitos",
        count(conclusao.texto) AS "conclusao.texto",
        count(conclusao.resumo) AS "conclusao.resumo",
        coalesce(sum(list_count(list_transform(documentos, lambda d: d.descricao))), 0)::BIGINT
            AS "documentos.descricao"
    FROM applications
    GROUP BY source_id
) UNPIVOT (filled FOR path IN (COLUMNS(* EXCLUDE source_id)))
