"""Tests for the HTTP client using stubbed responses. No network connections are opened."""

import io
import json
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.helpers import NOTE, create_df, collect_rows, make_uuid
from vectorload import DeliveryError, OptionError, load
from vectorload.options import LoadOptions
from vectorload.sinks import http

# All hosts, credentials and tokens in this file are fake test values.
AUTH_RESPONSES = [
    (
        200,
        {
            "href": "https://login.example/config",
            "clientId": "db",
            "scopes": ["openid"],
        },
    ),
    (200, {"token_endpoint": "https://login.example/token"}),
    (200, {"access_token": "granted", "expires_in": 300}),
]
OBJECTS = pa.record_batch(
    {"object_id": ["A", "b"], "payload": ['{"id":"A"}', '{"t":"é"}']}
)
SUCCESS_RESPONSE = (
    200,
    [{"id": "a", "result": {}}, {"id": "b", "result": {"status": "SUCCESS"}}],
)


def connect(options, *responses):
    calls, pending_responses = [], list(responses)

    def request(method, url, **kwargs):
        calls.append(SimpleNamespace(method=method, url=url, **kwargs))
        status, body = pending_responses.pop(0)
        return SimpleNamespace(
            status_code=status, text=json.dumps(body), json=lambda: body
        )

    class StubHttpClient(http.HttpClient):
        def open_session(self):
            return SimpleNamespace(request=request)

    load_options = LoadOptions.of(
        {"className": "Note", "host": "db.example", **options}
    )
    return StubHttpClient(load_options.connection, 1), calls


def test_sends_batch_in_one_request_with_api_key_headers_timeout_and_consistency_level():
    client, calls = connect(
        {"apiKey": "k", "header:X-Model-Key": "m", "timeout": 5}, SUCCESS_RESPONSE
    )
    assert client.send(OBJECTS, "QUORUM") == {}
    (call,) = calls
    assert (call.method, call.url) == ("POST", "https://db.example/v1/batch/objects")
    assert (call.params, call.timeout) == ({"consistency_level": "QUORUM"}, 5)
    assert (call.headers["authorization"], call.headers["x-model-key"]) == (
        "Bearer k",
        "m",
    )
    assert json.loads(call.data) == {"objects": [{"id": "A"}, {"t": "é"}]}


def test_grpc_option_raises_instead_of_falling_back_to_http():
    with pytest.raises(OptionError, match="gRPC"):
        connect({"grpc:host": "db.example:50051"})


def test_object_errors_are_keyed_by_submitted_id():
    error_result = {
        "id": "a",
        "result": {"errors": {"error": [{"message": "x"}, {"message": "y"}]}},
    }
    client, calls = connect({}, (200, [error_result, {"id": "b"}]))
    assert client.send(OBJECTS, None) == {"A": "x; y"}
    assert calls[0].params == {} and "authorization" not in calls[0].headers


@pytest.mark.parametrize("answer", [(503, "later"), (200, [{"id": "a"}])])
def test_error_status_or_incomplete_response_raises_delivery_error(answer):
    with pytest.raises(DeliveryError):
        connect({}, answer)[0].send(OBJECTS, None)


def test_get_class_returns_none_on_404_and_raises_on_other_errors():
    client, calls = connect(
        {"scheme": "http"}, (200, {"class": "Note"}), (404, ""), (401, "who?")
    )
    assert (client.get_class("Note"), client.get_class("a/b")) == (
        {"class": "Note"},
        None,
    )
    assert calls[1].url == "http://db.example/v1/schema/a%2Fb"
    with pytest.raises(DeliveryError, match="401"):
        client.get_class("Note")


@pytest.mark.parametrize(
    ("options", "grant"),
    [
        (
            {"oidc:username": "u", "oidc:password": "p"},
            {"grant_type": "password", "username": "u", "password": "p"},
        ),
        (
            {"oidc:clientSecret": "s"},
            {"grant_type": "client_credentials", "client_secret": "s"},
        ),
        (
            {"oidc:accessToken": "expired", "oidc:refreshToken": "r"},
            {"grant_type": "refresh_token", "refresh_token": "r"},
        ),
    ],
)
def test_caches_token_and_reauthenticates_on_expiry(monkeypatch, options, grant):
    clock = SimpleNamespace(now=1000)
    monkeypatch.setattr(http.time, "monotonic", lambda: clock.now)
    client, calls = connect(
        options | {"header:x": "1"},
        *AUTH_RESPONSES,
        SUCCESS_RESPONSE,
        SUCCESS_RESPONSE,
        *AUTH_RESPONSES,
        SUCCESS_RESPONSE
    )
    for clock.now in (1000, 1200, 1290):
        client.send(OBJECTS, None)
    assert len(calls) == 9
    assert calls[2].data == {"client_id": "db", "scope": "openid", **grant}
    assert not hasattr(calls[2], "headers")
    assert calls[-1].headers["authorization"] == "Bearer granted"


def test_uses_configured_access_token_before_expiry():
    options = {
        "oidc:accessToken": "t",
        "oidc:refreshToken": "r",
        "oidc:accessTokenLifetime": 600,
    }
    client, calls = connect(options, SUCCESS_RESPONSE)
    client.send(OBJECTS, None)
    assert calls[0].headers["authorization"] == "Bearer t"


def test_rejected_token_is_renewed_on_retry():
    responses = [*AUTH_RESPONSES, (401, "revoked"), *AUTH_RESPONSES, SUCCESS_RESPONSE]
    client, calls = connect({"oidc:clientSecret": "s"}, *responses)
    with pytest.raises(DeliveryError, match="revoked"):
        client.send(OBJECTS, None)
    assert client.send(OBJECTS, None) == {} and len(calls) == len(responses)


def test_host_is_required():
    with pytest.raises(OptionError):
        connect({"host": None})


def test_end_to_end_load_with_requests_session(spark, tmp_path):
    requests = pytest.importorskip("requests")
    class_schema = NOTE.to_dict()

    class EchoAdapter(requests.adapters.BaseAdapter):
        """In-process adapter that rejects every object and echoes the request in the error."""

        def send(self, request, **_):
            body = class_schema
            if request.method == "POST":
                request_details = [request.url, request.headers["Authorization"]]
                body = [
                    {
                        "result": {
                            "errors": {
                                "error": [
                                    {"message": json.dumps([*request_details, obj])}
                                ]
                            }
                        }
                    }
                    for obj in json.loads(request.body)["objects"]
                ]
            response = requests.Response()
            response.status_code, response.raw = 200, io.BytesIO(
                json.dumps(body).encode()
            )
            return response

        def close(self):
            pass

    class InProcessHttpClient(http.HttpClient):
        def open_session(self):
            session = super().open_session()
            session.mount("https://", EchoAdapter())
            return session

    delivery = load(
        create_df(
            spark, [("é", 1, make_uuid(1))], "title string, stars int, key string"
        ),
        {
            "className": "Note",
            "host": "db.example",
            "apiKey": "k",
            "consistencyLevel": "ONE",
        },
        client=InProcessHttpClient,
        id="key",
        retries=0,
        onFailure="record",
        receipts=str(tmp_path / "receipts"),
    )
    ((error_text,),) = collect_rows(delivery.receipts, "error_text")
    assert json.loads(error_text) == [
        "https://db.example/v1/batch/objects?consistency_level=ONE",
        "Bearer k",
        {"class": "Note", "id": make_uuid(1), "properties": {"title": "é", "stars": 1}},
    ]
