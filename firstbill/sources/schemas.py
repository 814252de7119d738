"""Declared schemas of the operational tables. Names match the source systems and are in Portuguese."""

CARD_TABLES = {
    "t_pessoafisica": (
        "idpessoafisica bigint, cpf string, nome string, sexo string, tempoempregado int, "
        "tempomoradiaanos int, estadonatal string, cidadenatal string, dataadmissaoprofissao date, "
        "idescolaridade bigint, idestadocivil bigint, idprofissao bigint, idmoradia bigint, "
        "idocupacao bigint, datacadastro date"
    ),
    "t_titular": (
        "idtitular bigint, idlojacadastro bigint, num_dependentes int, num_filhos int, possuiveiculo string"
    ),
    "t_limitecredito": "idtitular bigint, limiteaplicado decimal(18,2)",
    "t_clientecobranca": "idclientecobranca bigint, idtitular bigint, status string, datainicioatraso date",
    "t_lancamento": "idlancamento bigint, idclientecobranca bigint, valor decimal(18,2)",
    "t_pagamento": "idtitular bigint, origem string, status string, meiotransacao string",
    "t_dominio": "id bigint, dominio string, descricao string",
}

# Schema of the hourly export: a proposal with its applicant and store.
PROPOSAL_SCHEMA = (
    "codigooperacao bigint, codigoproposta string, instante string, instantefim string, "
    "nomepolitica string, resultado string, cpftitular string, codigoloja string"
)

INTAKE_TABLES = {
    "api_respostas": (
        "idresposta bigint, idrequisicao bigint, tentativa int, servico string, janela timestamp_ntz, "
        "recebido_em timestamp_ntz, corpo string"
    ),
    "propostas": f"{PROPOSAL_SCHEMA}, recebido_em timestamp_ntz",
    "dim_depara": "codigoloja string, filial string",
    "base_captacao": (
        "id bigint, loja_id bigint, dt_carga date, qnd_cpf_consultados bigint, "
        "create_date timestamp_ntz, update_date timestamp_ntz"
    ),
}

DECLARED_SCHEMAS = CARD_TABLES | INTAKE_TABLES

# The analysis table's schema depends on the source export, so only the row key and label columns are fixed.
ANALYSIS_TABLE = "base_tratada"
ROW_KEY = "linha"
LABEL = "flg_naopagou"
