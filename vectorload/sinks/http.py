"""Client for the database's REST API. Requires the ``requests`` package."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

import pyarrow as pa

from vectorload.errors import DeliveryError, OptionError
from vectorload.options import Connection
from vectorload.sinks.client import Client, get_object_ids

# REST API endpoints used during a load.
CLASS_PATH = "/v1/schema/{name}"
BATCH_PATH = "/v1/batch/objects"
OIDC_DISCOVERY_PATH = "/v1/.well-known/openid-configuration"

# Refresh the token this many seconds before it expires.
_TOKEN_REFRESH_MARGIN_SECONDS = 30


class HttpClient(Client):
    """Sends each batch as one request over a keep-alive connection."""

    def __init__(self, connection: Connection, run_id: int):
        super().__init__(connection, run_id)
        if not connection.host:
            raise OptionError(
                "Give the host of a database or the path of an object table"
            )
        if connection.grpc_host:
            raise OptionError(
                "grpc:host needs a client that speaks gRPC; name one in client"
            )
        self._root = f"{connection.scheme}://{connection.host}"
        self._session = self.open_session()

        credentials = connection.credentials
        self._token = credentials.secrets.get(
            "apiKey", credentials.secrets.get("oidc:accessToken")
        )
        self._refresh_token = credentials.refresh_token
        self._can_sign_in = credentials.method in ("password", "client_secret") or (
            credentials.method == "access_token" and bool(self._refresh_token)
        )
        self._renew_at = math.inf
        if self._can_sign_in:
            lifetime = credentials.token_lifetime if self._token else 0
            self._renew_at = time.monotonic() + lifetime - _TOKEN_REFRESH_MARGIN_SECONDS

    def open_session(self) -> Any:
        """Create the ``requests`` session. Override to configure proxies or certificates."""
        try:
            import requests
        except ImportError as error:
            raise OptionError(
                "Install requests to load into a database over HTTP"
            ) from error
        return requests.Session()

    def get_class(self, name: str) -> Mapping[str, Any] | None:
        response = self._call("GET", CLASS_PATH.format(name=quote(name, safe="")))
        return None if response.status_code == 404 else _parse_response_body(response)

    def send(
        self, objects: pa.RecordBatch, consistency_level: str | None
    ) -> Mapping[str, str]:
        payloads = objects["payload"].to_numpy(zero_copy_only=False)
        response = self._call(
            "POST",
            BATCH_PATH,
            params=(
                {"consistency_level": consistency_level} if consistency_level else {}
            ),
            data=f'{{"objects":[{",".join(payloads)}]}}'.encode(),
        )
        # Results are in request order. Match by position, as their ids may be formatted differently.
        results = _parse_response_body(response)
        errors_by_id = {}
        if len(results) != len(objects):
            raise DeliveryError(
                f"Got {len(results)} answers for {len(objects)} objects"
            )
        for object_id, result in zip(get_object_ids(objects), results):
            if errors := (result.get("result") or {}).get("errors"):
                errors_by_id[object_id] = "; ".join(
                    e["message"] for e in errors.get("error") or ()
                )
        return errors_by_id

    def close(self) -> None:
        self._session.close()

    def _call(self, method: str, path: str, **kwargs: Any) -> Any:
        if time.monotonic() >= self._renew_at:
            self._sign_in()
        headers = {"content-type": "application/json", **self.connection.headers}
        if self._token:
            headers["authorization"] = f"Bearer {self._token}"
        response = self._request(method, self._root + path, headers=headers, **kwargs)
        if response.status_code == 401 and self._can_sign_in:
            self._renew_at = 0
        return response

    def _request(self, method: str, url: str, **kwargs: Any) -> Any:
        timeout = self.connection.timeout or None
        return self._session.request(method, url, timeout=timeout, **kwargs)

    def _sign_in(self) -> None:
        """Fetch an access token from the OIDC provider advertised by the database."""
        provider = _parse_response_body(
            self._request("GET", self._root + OIDC_DISCOVERY_PATH)
        )
        endpoint = _parse_response_body(self._request("GET", provider["href"]))[
            "token_endpoint"
        ]
        form = {"client_id": provider["clientId"], **self._grant()}
        if provider.get("scopes"):
            form["scope"] = " ".join(provider["scopes"])
        token_response = _parse_response_body(
            self._request("POST", endpoint, data=form)
        )
        self._token = token_response["access_token"]
        self._refresh_token = token_response.get("refresh_token", self._refresh_token)
        self._renew_at = (
            time.monotonic()
            + token_response.get("expires_in", math.inf)
            - _TOKEN_REFRESH_MARGIN_SECONDS
        )

    def _grant(self) -> dict[str, str]:
        credentials = self.connection.credentials
        if credentials.method == "password":
            username, password = credentials.secrets.values()
            return {
                "grant_type": "password",
                "username": username,
                "password": password,
            }
        if credentials.method == "client_secret":
            (secret,) = credentials.secrets.values()
            return {"grant_type": "client_credentials", "client_secret": secret}
        return {"grant_type": "refresh_token", "refresh_token": self._refresh_token}


def _parse_response_body(response: Any) -> Any:
    if response.status_code >= 400:
        raise DeliveryError(f"HTTP {response.status_code}: {response.text}")
    return response.json()
