"""Tests for the service client using fake transports, with no network access."""

import io
import json
import urllib.request
from datetime import datetime
from urllib.error import HTTPError

from firstbill.operators import responses
from firstbill.sources.service import (
    HttpTransport,
    ProposalService,
    build_list_requests,
)
from tests import tables
from tests.comparison import assert_same_rows

HOUR = datetime(2018, 11, 4, 0)


def hours(spark):
    return tables.make_dataframe(spark, "janela timestamp_ntz", [(HOUR,), (HOUR,)])


def make_fake_service(refused_id=None):
    """Build a fake service that lists 41 proposals on the fourth attempt.

    Variable requests always fail for the batch containing ``refused_id``.
    """

    def transport(request):
        if request["servico"] == "LISTA":
            if request["tentativa"] == 1:
                raise TimeoutError
            body = {
                "quantidadeTotal": 41,
                "propostas": [{"codigoOperacao": code} for code in range(41)],
            }
            return {2: "<html>502</html>", 3: '{"errorMessage": "busy"}'}.get(
                request["tentativa"], json.dumps(body)
            )
        codes = json.loads(request["payload"])["codigoOperacao"]
        if refused_id in codes:
            return '{"errorMessage": "no"}'
        return json.dumps({"propostas": [{"codigoOperacao": code} for code in codes]})

    return ProposalService(transport, connections=2, first_pause_seconds=0)


def test_request_intervals_cover_hour_without_overlap(spark):
    intervals = sorted(
        tuple(json.loads(row.payload).values())
        for row in build_list_requests(hours(spark), 2).collect()
    )
    assert intervals == [
        ("04/11/2018 00:00:00.000", "04/11/2018 00:29:59.999"),
        ("04/11/2018 00:30:00.000", "04/11/2018 00:59:59.999"),
    ]


def test_all_attempts_are_persisted_and_rerun_fetches_only_missing_data(
    spark, tmp_path
):
    responses_df = responses.classify(
        make_fake_service(refused_id=40).fetch(hours(spark), str(tmp_path))
    )
    assert_same_rows(
        responses.summarize_request_outcomes(responses_df).select(
            "n_attempts", "n_error", "n_malformed", "outcome"
        ),
        [(4, 1, 2, "retried"), (1, 0, 0, "ok"), (1, 0, 0, "ok"), (6, 6, 0, "failed")],
    )
    assert responses.find_pending_proposals(responses_df).collect() == [(HOUR, 40, 1)]

    responses_df = responses.classify(
        make_fake_service().fetch(hours(spark), str(tmp_path))
    )
    assert (
        responses_df.select("idresposta").distinct().count()
        == responses_df.count()
        == 13
    )
    assert sorted(
        row.codigooperacao
        for row in responses.join_proposal_details(responses_df).collect()
    ) == list(range(41))


def test_http_transport_posts_json_and_returns_error_body(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(
            (
                http_request.full_url,
                http_request.data,
                http_request.get_header("Content-type"),
            )
        )
        if len(sent_requests) == 1:
            return io.BytesIO('{"a": "ç"}'.encode())
        raise HTTPError(
            http_request.full_url, 502, "Bad Gateway", {}, io.BytesIO(b"<html>")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport({"LISTA": "https://example.invalid/list"})
    request = {"servico": "LISTA", "payload": "{}"}
    assert [transport(request), transport(request)] == ['{"a": "ç"}', "<html>"]
    assert sent_requests[0] == (
        "https://example.invalid/list",
        b"{}",
        "application/json",
    )
