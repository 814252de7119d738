"""Tests for API response parsing. All bodies are synthetic, and some are intentionally malformed."""

import json
from datetime import datetime

from firstbill.operators import responses
from firstbill.plans import proposals
from tests import tables
from tests.comparison import assert_same_rows

HOUR = datetime(2018, 11, 24, 14)

BODIES_BY_STATUS = {
    "usable": [
        "{}",
        ' \n{"a": 1,\t"a": 2}\r\n',
        '{"propostas": "not a list", "quantidadeTotal": {}}',
        '{"nested": {"errorMessage": "x"}, "text": "errorMessage"}',
        '{"errormessage": "x"}',
        '{"_end": [1]}',
    ],
    "error": [
        '{"errorMessage": null}',
        '{"propostas": [], "errorMessage": ""}',
        '{"error\\u004dessage": 1}',
    ],
    "malformed": [
        *(None, "", " ", "null", "1", '"text"', "[]", "[{}]", "<html>502</html>"),
        *(
            '{"a": 1',
            '{"a": 1,}',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "line\nbreak"}',
        ),
        *("{} x", "{}{}", "{},{}", "{}]", '{},{"_end": "0"}]', '{"errorMessage": "cut'),
    ],
}


def make_response_rows(service, *bodies):
    rows = [
        {"servico": service, "janela": HOUR, "corpo": body, "tentativa": 1}
        for body in bodies
    ]
    return [
        row | {"idresposta": index, "idrequisicao": index}
        for index, row in enumerate(rows)
    ]


def classify_rows(spark, rows):
    return responses.classify(tables.make_dataframe(spark, "api_respostas", rows))


def make_list_body(*codes, total=None):
    items = [{"codigoOperacao": code} for code in codes]
    return json.dumps(
        {"quantidadeTotal": len(codes) if total is None else total, "propostas": items}
    )


def test_classifies_response_bodies_by_status(spark):
    expected = [
        (body, status) for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    ]
    df = classify_rows(
        spark, make_response_rows("LISTA", *(body for body, _ in expected))
    )
    assert_same_rows(df.select("corpo", "status"), expected)


def test_headers_require_usable_body_and_positive_total(spark):
    bodies = [
        make_list_body(1, None),
        make_list_body(2, total=0),
        make_list_body(3)[:-1],
        '{"errorMessage": 0, ' + make_list_body(4)[1:],
    ]
    headers_df = responses.headers(
        classify_rows(spark, make_response_rows("LISTA", *bodies))
    )
    assert_same_rows(
        headers_df.select("item_no", "codigooperacao"), [(1, 1), (2, None)]
    )


def test_field_type_mismatch_does_not_affect_other_proposals(spark):
    headers_df = responses.headers(
        classify_rows(spark, make_response_rows("LISTA", make_list_body(1, "two", 3)))
    )
    assert_same_rows(
        headers_df.select("item_no", "codigooperacao"), [(1, 1), (2, None), (3, 3)]
    )


def test_duplicate_variable_keeps_last_value(spark):
    entries = [
        '[{"PROP_CPF_TITULAR": "a"}, {"PROP_COD_LOJA": "1"}, {"PROP_CPF_TITULAR": "b"}]',
        '[{"PROP_CPF_TITULAR": "a"}, null, {"PROP_CPF_TITULAR": null, "PROP_COD_LOJA": 7}]',
        '[{"PROP_CPF_TITULAR": "a", "PROP_CPF_TITULAR": "\\u00e7", "prop_cod_loja": "1", "OTHER": [1]}]',
        "[]",
        "null",
    ]
    body = (
        '{"propostas": ['
        + ", ".join(f'{{"proposta": {{"entradas": {e}}}}}' for e in entries)
        + ", {}]}"
    )
    variables_df = responses.variables(
        classify_rows(spark, make_response_rows("VARIAVEIS", body))
    )
    expected = [
        (1, "b", "1"),
        (2, None, "7"),
        (3, "ç", None),
        *((item, None, None) for item in (4, 5, 6)),
    ]
    assert_same_rows(
        variables_df.select("item_no", "cpftitular", "codigoloja"), expected
    )


def test_duplicates_fan_out_and_unmatched_proposals_stay_pending(spark):
    df = classify_rows(
        spark,
        2
        * (
            make_response_rows("LISTA", make_list_body(1, 2, None))
            + make_response_rows("VARIAVEIS", make_list_body(1, 3, None))
        ),
    )
    assert [
        row.codigooperacao for row in responses.join_proposal_details(df).collect()
    ] == [1] * 4
    assert responses.find_pending_proposals(df).collect() == [(HOUR, 2, 2)]


def test_allows_five_retries_and_writes_all_responses_by_route(spark, tmp_path):
    attempts = {
        1: [(1, "{}"), (1, "{}")],
        2: [(1, None), (6, "{}")],
        3: [(7, "{}")],
        4: [(1, '{"errorMessage": 1}')],
    }
    rows = [
        {"idrequisicao": key, "tentativa": n, "corpo": body}
        for key in attempts
        for n, body in attempts[key]
    ]
    data_dir = tables.write_tables(tmp_path / "data", api_respostas=rows)
    outcomes_df = proposals.request_outcomes(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        outcomes_df.select("idrequisicao", "n_attempts", "outcome"),
        [(1, 1, "ok"), (2, 2, "retried"), (3, 1, "failed"), (4, 1, "failed")],
    )
    rejects_df = spark.read.parquet(str(tmp_path / "responses.parquet/route=rejects"))
    assert_same_rows(
        rejects_df.select("corpo", "status"),
        [(None, "malformed"), ('{"errorMessage": 1}', "error")],
    )
    assert (
        spark.read.parquet(str(tmp_path / "responses.parquet/route=data")).count() == 4
    )
