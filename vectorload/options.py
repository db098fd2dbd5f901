"""Load options, validated once and grouped by what they control.

Option names are case-insensitive; values are case-sensitive. The README lists every option.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from vectorload.errors import OptionError

# Sender defaults: objects per request, retries per batch, and backoff and timeout in seconds.
DEFAULT_BATCH_SIZE = 100
DEFAULT_RETRIES = 2
DEFAULT_RETRIES_BACKOFF = 2
DEFAULT_TIMEOUT = 60

# How many replicas must acknowledge a request.
CONSISTENCY_LEVELS = ("ONE", "QUORUM", "ALL")

# Authentication methods in order of precedence, each with its required options.
AUTH_METHODS = {
    "password": ("oidc:username", "oidc:password"),
    "client_secret": ("oidc:clientSecret",),
    "access_token": ("oidc:accessToken",),
    "api_key": ("apiKey",),
}
ANONYMOUS = "anonymous"


class _Given:
    """Consumes options by name and tracks which ones remain unread."""

    def __init__(self, options: Mapping[str, Any]):
        self._unread = {k.lower(): (k, v) for k, v in options.items() if v is not None}

    def value(self, name: str, default: Any = None) -> Any:
        return self._unread.pop(name.lower(), (name, default))[1]

    def number(self, name: str, default: Any, at_least: int, kind: type = int) -> Any:
        value = self.value(name, default)
        if value is None:
            return None
        try:
            number = kind(str(value))
        except ValueError:
            raise OptionError(
                f"{name} must be of type {kind.__name__}, not {value!r}"
            ) from None
        if not number >= at_least:
            raise OptionError(f"{name} must be at least {at_least}, not {value!r}")
        return number

    def choice(
        self, name: str, allowed: tuple[str, ...], default: str | None = None
    ) -> Any:
        value = self.value(name) or default
        if value is not None and value not in allowed:
            raise OptionError(
                f"{name} must be one of {', '.join(allowed)}, not {value!r}"
            )
        return value

    def flag(self, name: str, default: bool) -> bool:
        value = str(self.value(name, default)).lower()
        if value not in ("true", "false"):
            raise OptionError(f"{name} must be true or false, not {value!r}")
        return value == "true"

    def columns(self, name: str) -> tuple[str, ...]:
        value = self.value(name) or ()
        return (
            tuple(map(str.strip, value.split(",")))
            if isinstance(value, str)
            else tuple(value)
        )

    def family(self, prefix: str) -> dict[str, Any]:
        """Read all options starting with ``prefix``, stripping the prefix and preserving case."""
        keys = [key for key in self._unread if key.startswith(prefix.lower())]
        return {
            name[len(prefix) :]: value for name, value in map(self._unread.pop, keys)
        }

    def named(self, name: str) -> dict[str, str]:
        """Merge the ``name:<key>`` options with the ``key=value`` pairs in the option ``name``."""
        pairs = [pair.split("=", 1) for pair in self.columns(name)]
        if any(len(pair) != 2 for pair in pairs):
            raise OptionError(f"{name} must list pairs of the form name=column")
        return self.family(f"{name}:") | {
            key.strip(): value.strip() for key, value in pairs
        }

    def refuse_unread(self) -> None:
        if self._unread:
            names = ", ".join(name for name, _ in self._unread.values())
            raise OptionError(f"Unknown options: {names}")


@dataclass(frozen=True)
class Credentials:
    """The selected authentication method and its secrets, keyed by option name."""

    method: str = ANONYMOUS
    secrets: Mapping[str, str] = field(default_factory=dict, repr=False)
    token_lifetime: int = 0
    refresh_token: str = field(default="", repr=False)

    @classmethod
    def _read(cls, reader: _Given) -> Credentials:
        secrets_by_method = {
            method: {name: str(reader.value(name, "")) for name in names}
            for method, names in AUTH_METHODS.items()
        }
        configured_methods = (
            m
            for m, secrets in secrets_by_method.items()
            if all(map(str.strip, secrets.values()))
        )
        method = next(configured_methods, ANONYMOUS)
        return cls(
            method,
            secrets_by_method.get(method, {}),
            reader.number("oidc:accessTokenLifetime", 0, at_least=0),
            reader.value("oidc:refreshToken", ""),
        )


@dataclass(frozen=True)
class Connection:
    """Connection settings for the target: a database at ``host``, or a folder at ``path``."""

    scheme: str = "https"
    host: str | None = None
    path: str | None = None
    timeout: float = DEFAULT_TIMEOUT
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    credentials: Credentials = Credentials()
    grpc_host: str | None = None
    grpc_secured: bool = False

    @classmethod
    def _read(cls, reader: _Given) -> Connection:
        return cls(
            scheme=reader.choice("scheme", ("http", "https"), "https"),
            host=reader.value("host"),
            path=reader.value("path"),
            timeout=reader.number("timeout", DEFAULT_TIMEOUT, at_least=0, kind=float),
            headers={
                name.lower(): str(v) for name, v in reader.family("header:").items()
            },
            credentials=Credentials._read(reader),
            grpc_host=reader.value("grpc:host"),
            grpc_secured=reader.flag("grpc:secured", False),
        )


@dataclass(frozen=True)
class Roles:
    """The non-property roles of input columns, such as id, tenant and vector."""

    id: str | None = None
    id_from: tuple[str, ...] = ()
    id_namespace: uuid.UUID = uuid.NAMESPACE_URL
    check_ids: bool = True
    tenant: str | None = None
    tenant_column: str | None = None
    require_tenant: bool = False
    vector: str | None = None
    vectors: Mapping[str, str] = field(default_factory=dict)
    multi_vectors: Mapping[str, str] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    version: str | None = None
    keep: tuple[str, ...] = ()
    ignore: tuple[str, ...] = ()

    @property
    def generates_ids(self) -> bool:
        return self.id is None and not self.id_from

    @property
    def traced(self) -> list[str]:
        """Pass-through columns that are written to an object's receipt but never sent."""
        return list(dict.fromkeys(self.keep + self.order_by))

    @property
    def side_columns(self) -> list[str]:
        """Input columns in addition to the class properties, the id and the vectors."""
        tenant_and_version = filter(None, [self.tenant_column, self.version])
        return list(
            dict.fromkeys(
                [*self.traced, *self.id_from, *tenant_and_version, *self.ignore]
            )
        )

    @classmethod
    def _read(cls, reader: _Given) -> Roles:
        # A column named by several options gets only one role, in this order of precedence:
        # default vector, named vector, multi-vector, id.
        vector = reader.value("vector")
        vectors = _unassigned_columns(reader.named("vectors"), [vector])
        multi_vectors = _unassigned_columns(
            reader.named("multiVectors"), [vector, *vectors.values()]
        )
        assigned = [vector, *vectors.values(), *multi_vectors.values()]
        id_column = _unassigned_columns({"id": reader.value("id")}, assigned).get("id")
        try:
            namespace = uuid.UUID(str(reader.value("idNamespace", uuid.NAMESPACE_URL)))
        except ValueError:
            raise OptionError("idNamespace must be a UUID") from None
        roles = cls(
            id=id_column,
            id_from=reader.columns("idFrom"),
            id_namespace=namespace,
            check_ids=reader.flag("checkIds", True),
            tenant=reader.value("tenant"),
            tenant_column=reader.value("tenantColumn"),
            require_tenant=reader.flag("requireTenant", False),
            vector=vector,
            vectors=vectors,
            multi_vectors=multi_vectors,
            order_by=reader.columns("orderBy"),
            version=reader.value("version"),
            keep=reader.columns("keep"),
            ignore=reader.columns("ignore"),
        )
        roles._check()
        return roles

    def _check(self) -> None:
        if self.id and self.id_from:
            raise OptionError("Give id or idFrom, not both")
        if self.tenant is not None and self.tenant_column:
            raise OptionError("Give tenant or tenantColumn, not both")
        if self.order_by and self.generates_ids:
            raise OptionError("orderBy picks one row per id, so it needs id or idFrom")
        if self.version and (self.generates_ids or self.order_by):
            raise OptionError(
                "version needs id or idFrom, and takes the place of orderBy"
            )
        if duplicate_names := self.vectors.keys() & self.multi_vectors.keys():
            raise OptionError(
                f"Named both as a vector and as a multi-vector: {sorted(duplicate_names)}"
            )


def _unassigned_columns(
    columns: Mapping[str, str | None], assigned: list[str | None]
) -> dict[str, str]:
    assigned_lower = {column.lower() for column in assigned if column}
    return {
        name: c for name, c in columns.items() if c and c.lower() not in assigned_lower
    }


@dataclass(frozen=True)
class LoadOptions:
    """Validated options for a batch or streaming load."""

    class_name: str
    connection: Connection = Connection()
    roles: Roles = Roles()
    client: str | type | None = None
    batch_size: int = DEFAULT_BATCH_SIZE
    retries: int = DEFAULT_RETRIES
    retries_backoff: float = DEFAULT_RETRIES_BACKOFF
    consistency_level: str | None = None
    stop_on_failure: bool = True
    send_tasks: int | None = None
    check_first: bool = True
    quarantine: str | None = None
    receipts: str | None = None
    checkpoint: str | None = None

    @classmethod
    def of(
        cls, options: Mapping[str, Any] | None = None, /, **overrides: Any
    ) -> LoadOptions:
        """Parse and validate ``options`` and ``overrides``; a repeated name uses its last value."""
        reader = _Given({**(options or {}), **overrides})
        class_name = reader.value("className")
        if not class_name:
            raise OptionError("className is required")
        parsed_options = cls(
            class_name=class_name,
            connection=Connection._read(reader),
            roles=Roles._read(reader),
            client=reader.value("client"),
            batch_size=reader.number("batchSize", DEFAULT_BATCH_SIZE, at_least=1),
            retries=reader.number("retries", DEFAULT_RETRIES, at_least=0),
            retries_backoff=reader.number(
                "retriesBackoff", DEFAULT_RETRIES_BACKOFF, 0, float
            ),
            consistency_level=reader.choice("consistencyLevel", CONSISTENCY_LEVELS),
            stop_on_failure=reader.choice("onFailure", ("fail", "record"), "fail")
            == "fail",
            send_tasks=reader.number("sendTasks", None, at_least=1),
            check_first=reader.flag("checkFirst", True),
            quarantine=reader.value("quarantine"),
            receipts=reader.value("receipts"),
            checkpoint=reader.value("checkpointLocation"),
        )
        reader.refuse_unread()
        if not parsed_options.stop_on_failure and not parsed_options.receipts:
            raise OptionError(
                "onFailure=record needs receipts, or failures would go unnoticed"
            )
        return parsed_options


def require_append(mode: str) -> None:
    """Raise unless ``mode`` is append, because the target cannot be truncated."""
    if mode.lower() != "append":
        raise OptionError(f"Only the append mode is supported, not {mode!r}")
