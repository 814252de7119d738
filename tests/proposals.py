"""One day of synthetic proposals, with two applicants for store 1 and one for store 2."""

import json
from datetime import date, datetime, timedelta

DAY = date(2018, 11, 24)
LONG_AGO = datetime(2018, 1, 1)


def proposal(
    operation_id,
    time,
    applicant_id,
    store_code,
    policy="CARTAO_P1",
    delay=timedelta(seconds=1),
):
    event_time = datetime.fromisoformat(f"{DAY} {time}")
    return {
        "codigooperacao": operation_id,
        "instante": f"{event_time:%d/%m/%Y %H:%M:%S.%f}"[:-3],
        "nomepolitica": policy,
        "cpftitular": applicant_id,
        "codigoloja": store_code,
        "recebido_em": event_time + delay,
    }


PROPOSALS = [
    proposal(1, "06:59:59.999", "a", "001"),
    proposal(2, "09:00", "a", "002", policy="CARTAO_P2"),
    proposal(3, "09:05", "a", "001"),
    proposal(4, "09:30", "a", "002"),
    proposal(5, "09:59:59.999", "b", "002"),
    proposal(6, "10:00", "a", "001"),
    proposal(7, "10:10", "c", "unmapped"),
    proposal(8, "10:20", "c", "002"),
    proposal(9, "23:00", "d", "001"),
]


def make_counter_row(row_id, store_id, count, load_date=DAY):
    audit_fields = {"create_date": LONG_AGO, "update_date": LONG_AGO}
    return {
        "id": row_id,
        "loja_id": store_id,
        "dt_carga": load_date,
        "qnd_cpf_consultados": count,
        **audit_fields,
    }


# Store 1 already has two counter rows for DAY, and store 2 has one for the previous day.
LOOKUPS = {
    "dim_depara": [{"codigoloja": "001", "filial": "CENTRO"}] * 2
    + [{"codigoloja": "002", "filial": "JAÇANA"}],
    "t_dominio": [
        {"id": 1, "dominio": "LOJA_CAPTACAO", "descricao": "CENTRO"},
        {"id": 2, "dominio": "LOJA_CAPTACAO", "descricao": "JACANA"},
        {"id": 3, "dominio": "LOJA", "descricao": "CENTRO"},
    ],
    "base_captacao": [
        make_counter_row(10, 1, 100),
        make_counter_row(20, 1, 200),
        make_counter_row(30, 2, 300, DAY - timedelta(days=1)),
    ],
}
COUNTERS_BEFORE = [(10, 1, 100), (20, 1, 200), (30, 2, 300)]
COUNTERS_AFTER = [(10, 1, 102), (20, 1, 202), (30, 2, 300), (31, 2, 1)]


def collect_counter_totals(counters_df):
    return sorted(counters_df.select("id", "loja_id", "qnd_cpf_consultados").collect())


def list_body(proposals):
    fields = {
        "codigoOperacao": "codigooperacao",
        "instante": "instante",
        "nomePolitica": "nomepolitica",
    }
    items = [
        {field: row[column] for field, column in fields.items()} for row in proposals
    ]
    return json.dumps({"quantidadeTotal": len(items), "propostas": items})


def variables_body(proposals):
    def build_item(row):
        entries = [
            {"PROP_CPF_TITULAR": row["cpftitular"]},
            {"PROP_COD_LOJA": row["codigoloja"]},
        ]
        return {
            "codigoOperacao": row["codigooperacao"],
            "proposta": {"entradas": entries},
        }

    return json.dumps({"propostas": [build_item(row) for row in proposals]})


def to_responses(proposals):
    """Build one list response and one variables response per proposal."""
    return [
        {
            "servico": service,
            "janela": datetime.strptime(row["instante"][:13], "%d/%m/%Y %H"),
            "corpo": build_body([row]),
        }
        for row in proposals
        for service, build_body in (("LISTA", list_body), ("VARIAVEIS", variables_body))
    ]
