import pytest

from vectorload import OptionError
from vectorload.options import LoadOptions

# All credentials in this file are dummy test values.


def options(overrides=None, **kwargs):
    return LoadOptions.of({"className": "Note", **(overrides or {})}, **kwargs)


def test_defaults():
    parsed = options()
    assert (parsed.batch_size, parsed.retries, parsed.retries_backoff) == (100, 2, 2)
    assert (parsed.connection.timeout, parsed.consistency_level) == (60, None)
    assert (parsed.connection.grpc_host, parsed.connection.grpc_secured) == (
        None,
        False,
    )
    assert parsed.connection.credentials.method == "anonymous"
    assert parsed.roles.generates_ids and parsed.roles.tenant is None


def test_parses_case_insensitive_keys_and_string_values():
    parsed = LoadOptions.of(
        {
            "CLASSNAME": "Note",
            "batchsize": "19",
            "RetriesBackoff": "0.5",
            "GRPC:secured": "TRUE",
        },
        ID="Key",
        orderby="at, seq",
    )
    assert (parsed.class_name, parsed.batch_size, parsed.retries_backoff) == (
        "Note",
        19,
        0.5,
    )
    assert parsed.connection.grpc_secured
    assert (parsed.roles.id, parsed.roles.order_by) == ("Key", ("at", "seq"))


def test_lowercases_header_names_and_preserves_vector_name_case():
    parsed = options(
        {"Header:X-Key": "Value", "VECTORS:byTitle": "a", "multivectors:Tokens": "b"}
    )
    assert parsed.connection.headers == {"x-key": "Value"}
    assert (parsed.roles.vectors, parsed.roles.multi_vectors) == (
        {"byTitle": "a"},
        {"Tokens": "b"},
    )


def test_auth_method_precedence():
    auth_options = {
        "oidc:username": "someone",
        "oidc:password": "made-up",
        "oidc:clientSecret": "made-up",
        "oidc:accessToken": "made-up",
        "apiKey": "made-up",
    }
    methods = [options(auth_options).connection.credentials.method]
    for name in list(auth_options)[1:]:
        auth_options[name] = "  "
        methods.append(options(auth_options).connection.credentials.method)
    assert methods == [
        "password",
        "client_secret",
        "access_token",
        "api_key",
        "anonymous",
    ]


def test_repr_excludes_secrets():
    parsed = options(
        {"apiKey": "made-up", "header:x": "made-up", "oidc:refreshToken": "made-up"}
    )
    assert "made-up" not in repr(parsed)


def test_column_is_assigned_only_highest_priority_role():
    roles = options(
        {
            "vector": "a",
            "vectors:x": "A",
            "vectors:y": "b",
            "multiVectors:z": "b",
            "id": "b",
        }
    ).roles
    assert (roles.vector, roles.vectors, roles.multi_vectors) == ("a", {"y": "b"}, {})
    assert roles.generates_ids


@pytest.mark.parametrize(
    "given",
    [
        {"className": ""},
        {"retries": -1},
        {"retries": "1.5"},
        {"retriesBackoff": "nan"},
        {"batchSize": 0},
        {"consistencyLevel": "quorum"},
        {"scheme": "ftp"},
        {"grpc:secured": "yes"},
        {"batchSzie": 10},
        {"id": "a", "idFrom": "b"},
        {"idFrom": "a", "idNamespace": "none"},
        {"tenant": "a", "tenantColumn": "b"},
        {"orderBy": "at"},
        {"vectors:x": "a", "multiVectors:x": "b"},
        {"onFailure": "record"},
    ],
    ids=str,
)
def test_rejects_invalid_options(given):
    with pytest.raises(OptionError):
        options(given)


@pytest.mark.parametrize("level", ["ONE", "QUORUM", "ALL"])
def test_consistency_levels(level):
    assert options(consistencyLevel=level).consistency_level == level
