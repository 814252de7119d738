"""Tests for jobs on small synthetic datasets with hand-calculated expected values."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from firstbill.operators.cohorts import PERSON_CODES
from firstbill.plans import cleaning, cohorts, profiling, proposals
from tests import tables
from tests.comparison import assert_same_rows
from tests.proposals import LOOKUPS, proposal

COLUMNS = (
    *(
        "linha",
        "flg_naopagou",
        "tempoempregado",
        "tempomoradiaanos",
        "prop_valor_renda_bruta",
        "score_bv",
    ),
    *("sexo", "escolaridade", "case_score_x_loja", "flx_boavistanet", "dias_atraso"),
)
ROWS = [
    (1, 0, 1, 5, "1000", 500.0, "F", "Outros", "D-", " SEGUIR - A\t", None),
    (2, 0, 2, None, "2000,5", float("nan"), "F", "outros", None, "   ", None),
    (3, 0, 3, 50, "3000", None, "F", None, "G", None, None),
    (4, 1, 4, 5, " 6000,5 ", 300.0, "F", "Superior (Completo)", "B-", "PARAR - R", 100),
    (5, 1, 5, 5, "5000", 200.0, None, "Outros", "A", "SEGUIR-ALM", 120),
    (6, 1, 90, 51, "R$ 9000", 100.0, "F", None, "", "other", None),
    (7, 1, 6, 5, "10000,01", 100.0, "F", None, "F", "SEGUIR - P", None),
]


@pytest.fixture(scope="module")
def lines(small_data, tmp_path_factory):
    schema = tables.read(small_data, "base_tratada").schema
    table = pa.Table.from_pylist([dict(zip(COLUMNS, row)) for row in ROWS], schema)
    return tables.write_tables(tmp_path_factory.mktemp("lines"), base_tratada=table)


@pytest.fixture(scope="module")
def card(spark, tmp_path_factory):
    """Write a card database with four cardholders.

    Holder 1 has defaulted, holders 2 and 3 have no collection cases, and holder 4 has only closed cases.
    """
    codes = {f"id{code}": 1 for code in PERSON_CODES}
    registration_dates = {
        1: date(2018, 2, 1),
        2: date(2018, 2, 28),
        3: date(2018, 3, 1),
        4: date(2018, 3, 2),
    }
    cases = [
        (1, 1, "A", date(2018, 8, 16)),
        (2, 1, "I", date(2018, 1, 1)),
        (3, 4, "I", None),
        (4, 4, None, None),
    ]
    ledger_entries = [
        (1, Decimal(30)),
        (1, Decimal(-5)),
        (1, None),
        (2, Decimal(1000)),
        (3, Decimal(7)),
    ]

    def make_response(response_id, *items):
        body = [
            {
                "codigoOperacao": code,
                "proposta": {
                    "entradas": [{"PROP_CPF_TITULAR": cpf, "PROP_CEP_RESIDENCIAL": cep}]
                },
            }
            for code, cpf, cep in items
        ]
        metadata = {
            "idresposta": response_id,
            "servico": "VARIAVEIS",
            "janela": datetime(2018, 11, 24, 9),
        }
        return metadata | {"corpo": json.dumps({"propostas": body})}

    return tables.write_tables(
        tmp_path_factory.mktemp("card"),
        t_pessoafisica=[
            {"idpessoafisica": key, "cpf": str(key), "datacadastro": day, **codes}
            for key, day in registration_dates.items()
        ],
        t_titular=[
            {"idtitular": key, "idlojacadastro": 1} for key in registration_dates
        ],
        t_limitecredito=[
            {"idtitular": key, "limiteaplicado": Decimal(500)}
            for key in [*registration_dates, 2]
        ],
        t_clientecobranca=[
            dict(
                zip(
                    ("idclientecobranca", "idtitular", "status", "datainicioatraso"),
                    case,
                )
            )
            for case in cases
        ],
        t_lancamento=[
            {"idclientecobranca": case_id, "valor": amount}
            for case_id, amount in ledger_entries
        ],
        t_pagamento=[],
        t_dominio=[
            {"id": 1, "dominio": name.upper(), "descricao": name}
            for name in (*PERSON_CODES, "loja")
        ],
        api_respostas=[
            make_response(
                1, (9, "00000000001", "highest operation"), (5, "2", "earlier answer")
            ),
            make_response(
                2,
                (8, "1", "lower"),
                (None, "1", "none"),
                (5, "02", "earlier item"),
                (5, "2", "last item"),
            ),
        ],
    )


def index_by_first_column(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_class_balance(spark, lines):
    assert profiling.class_balance(spark, lines).collect() == [
        (1, 4, 7, 84, 4 / 7),
        (0, 3, 7, 84, 3 / 7),
    ]


def test_missing_report(spark, lines):
    report = index_by_first_column(profiling.missing_report(spark, lines))
    assert (report["score_bv"], report["flx_boavistanet"]) == (
        ("double", 2),
        ("string", 1),
    )
    assert report["limite"] == ("decimal(18,2)", 7) and len(report) == 84 - 4


def test_label_breakdown(spark, lines):
    nonzero_counts = {
        name: counts
        for name, counts in index_by_first_column(
            profiling.label_breakdown(spark, lines)
        ).items()
        if any(counts)
    }
    assert nonzero_counts == {
        "employed_over_40": (0, 1),
        "resident_over_50": (0, 1),
        "income_over_5000": (0, 2),
        "income_over_10000": (0, 1),
        "education_other": (1, 1),
    }


def test_filled_counts_by_label(spark, lines):
    report = index_by_first_column(profiling.filled_counts_by_label(spark, lines))
    assert [report[name] for name in ("score_bv", "dias_atraso", "cpf")] == [
        (1, 4, False),
        (0, 2, True),
        (0, 0, False),
    ]


def test_low_information_report(spark, lines):
    report = index_by_first_column(profiling.low_information_report(spark, lines))
    expected = {
        "sexo": (6, 6, 1.0, True),
        "score_bv": (5, 2, 0.4, False),
        "cpf": (0, 0, None, True),
    }
    assert {name: report[name] for name in expected} == expected


def test_high_income_defaulters(spark, lines):
    expected = [(4, None, 6000.5, None, 2), (7, None, 10000.01, None, 2)]
    assert_same_rows(profiling.high_income_defaulters(spark, lines), expected)


def test_outlier_profile(spark, lines):
    """Years employed has Q1 = 2.5 and Q3 = 5.5, so the upper IQR fence is 10."""
    outliers_df = profiling.outlier_profile(spark, lines).where(
        "column_name = 'tempoempregado'"
    )
    assert outliers_df.collect() == [("tempoempregado", 1, 1, 0.25, *[90.0] * 6)]


def test_cap_losses(spark, lines):
    payers = [(1, 0, 3, 0, 0, 3), (2, 0, 3, 1, 1, 1), (3, 0, 1, 0, 0, 1)]
    defaulters = [(1, 1, 4, 0, 1, 3), (2, 1, 3, 0, 0, 3), (3, 1, 3, 0, 1, 2)]
    assert_same_rows(cleaning.cap_losses(spark, lines), payers + defaulters)


def test_default_rate_by_level(spark, lines):
    """Only rows 1, 4 and 5 pass the upper-bound filters."""
    rates_df = cleaning.default_rate_by_level(spark, lines).where(
        "column_name IN ('sexo', 'faixa_renda_bruta')"
    )
    income_bands = [
        ("faixa_renda_bruta", "0", 1, 0, 0.0),
        ("faixa_renda_bruta", "2", 2, 2, 1.0),
    ]
    assert_same_rows(
        rates_df,
        [("sexo", "F", 2, 1, 0.5), ("sexo", "MISSING", 1, 1, 1.0), *income_bands],
    )


def test_fill_categories(spark, lines):
    filled_pdf = cleaning.fill_categories(spark, lines).orderBy("linha").toPandas()
    assert list(filled_pdf.case_score_x_loja) == ["D-", "A", "G", "B-", "A", "", "F"]
    assert list(filled_pdf.flx_boavistanet[:4]) == [
        "SEGUIR - A",
        "MISSING",
        "MISSING",
        "PARAR - R",
    ]
    assert (filled_pdf.flx_anatel[0], filled_pdf.gtwr_0001_situacao_cadastral[0]) == (
        "SEGUIR - A",
        "REGULAR",
    )


def test_ordinal_codes(spark, lines):
    codes_df = cleaning.ordinal_codes(spark, lines).orderBy("linha")
    assert list(
        zip(
            *codes_df.select(
                "enc_case_score_x_loja", "enc_flx_boavistanet", "enc_escolaridade"
            ).collect()
        )
    ) == [
        (1.5, 5, None, 3.5, 5, None, 1),
        (4, 1, 1, 2, 5, None, 3),
        (3, None, None, 4, 3, None, None),
    ]


def test_holder_collections(spark, card):
    expected = [
        (1, 2, 1, 4, Decimal("25.00"), 100),
        (2, 0, 0, 0, None, None),
        (3, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        cohorts.holder_collections(spark, card), [*expected, (4, 2, 0, 1, None, None)]
    )


def test_default_rate_by_store(spark, card):
    expected = [
        (1, date(2018, 2, 1), "loja", 1, 1, 0.5),
        (1, date(2018, 3, 1), "loja", 0, 1, 0.0),
    ]
    assert_same_rows(cohorts.default_rate_by_store(spark, card), expected)


def test_labelled_base_deduplicates_by_highest_operation_then_response_then_item(
    spark, card
):
    matched_df = cohorts.labelled_base(spark, card).select(
        "cpf", "flg_naopagou", "codigooperacao", "prop_cep_residencial"
    )
    assert_same_rows(
        matched_df, [("1", 1, 9, "highest operation"), ("2", 0, 5, "last item")]
    )


def test_store_code_resolution(spark, tmp_path):
    branches = [
        ("003", "CENTRO"),
        ("003", "JAÇANA"),
        ("004", "centro"),
        ("005", None),
        ("006", "CENTRO"),
    ]
    crosswalk = LOOKUPS["dim_depara"] + [
        {"codigoloja": code, "filial": branch} for code, branch in branches
    ]
    proposal_rows = [
        proposal(1, "03:00", "a", code)
        for code in ("001", "001", "003", "004", "005", "1", None)
    ]
    data_dir = tables.write_tables(
        tmp_path, **LOOKUPS | {"propostas": proposal_rows, "dim_depara": crosswalk}
    )
    assert index_by_first_column(proposals.store_code_resolution(spark, data_dir)) == {
        "001": (2, 1, 1, "ok"),
        "003": (1, 2, 2, "ambiguous"),
        "004": (1, 1, 0, "no_store"),
        "005": (1, 0, 0, "no_branch"),
        "1": (1, 0, 0, "no_branch"),
    }
