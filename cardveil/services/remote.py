"""Tokenization through a remote service, called from the executors in large batches."""

import json
import ssl
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import batched
from pathlib import Path
from time import sleep
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from cardveil.errors import ConfigurationError, TokenServiceError

REQUEST_KEYS = 100_000

# Retries after the first attempt, initial backoff in seconds, and retryable HTTP status codes.
RETRIES = 3
BACKOFF_SECONDS = 0.3
RETRY_STATUSES = (429, 500, 502, 503, 504)
_EXPIRED_STATUSES = (401, 403)

Encoder = Callable[[Sequence[str]], Sequence[str | None]]


@dataclass(frozen=True)
class BatchService:
    """Tokenizes keys using any function that maps a list of keys to a list of tokens in the same order.

    ``connect`` is called once per non-empty partition and returns that function. ``connections`` is the number
    of partitions, which caps the number of concurrent requests to the service.
    """

    connect: Callable[[], Encoder]
    request_keys: int = REQUEST_KEYS
    connections: int = 8

    def mint(self, keys: DataFrame) -> DataFrame:
        """Tokenize a DataFrame of distinct ``card_key`` values; ``token`` is null if the service returns none."""
        connect = self.connect
        batch_size = self.request_keys

        def request_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = None
            for key_batch in batched(
                (key for batch in batches for key in batch[0].to_pylist()), batch_size
            ):
                encode = encode or connect()
                tokens = list(encode(list(key_batch)))[: len(key_batch)]
                tokens += [None] * (len(key_batch) - len(tokens))
                yield pa.record_batch(
                    {
                        "card_key": pa.array(key_batch),
                        "token": pa.array(tokens, pa.string()),
                    }
                )

        repartitioned_df = keys.select("card_key").repartition(
            self.connections, "card_key"
        )
        return repartitioned_df.mapInArrow(
            request_tokens, "card_key string, token string"
        )


@dataclass(frozen=True)
class ServiceSettings:
    """Endpoints and credentials for an HTTP token service. ``request_fields`` are added to every encode request."""

    login_url: str
    encode_url: str
    role_id: str = field(repr=False)
    secret_id: str = field(repr=False)
    request_fields: dict[str, Any] = field(default_factory=dict)
    verify_ssl: bool = True
    timeout_seconds: float = 300
    connections: int = 8

    @classmethod
    def from_file(cls, path: str) -> "ServiceSettings":
        """Load the settings from a local JSON file whose keys match the field names."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, ValueError, TypeError) as error:
            raise ConfigurationError(
                f"the service settings {path} are missing or invalid"
            ) from error


Transport = Callable[
    [ServiceSettings, str, dict[str, Any], str | None], tuple[int, Any]
]


def post_json(
    settings: ServiceSettings, url: str, body: dict[str, Any], session: str | None
) -> tuple[int, Any]:
    """POST a JSON request and return the status code and parsed response body (None on an HTTP error)."""
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    if session:
        request.add_unredirected_header("Authorization", f"Bearer {session}")
    context = ssl.create_default_context()
    if not settings.verify_ssl:
        context.check_hostname, context.verify_mode = False, ssl.CERT_NONE
    try:
        with urllib.request.urlopen(
            request, timeout=settings.timeout_seconds, context=context
        ) as response:
            return response.status, json.load(response)
    except urllib.error.HTTPError as error:
        return error.code, None


class ServiceClient:
    """Authenticated token service client. Error messages never include request or response bodies."""

    def __init__(self, settings: ServiceSettings, transport: Transport = post_json):
        self._settings = settings
        self._transport = transport
        self._session = self._log_in()

    def encode(self, keys: Sequence[str]) -> list[str | None]:
        """Return tokens matched to ``keys`` by position, reauthenticating once if the session has expired."""
        body = {
            **self._settings.request_fields,
            "batch_input": [{"value": key} for key in keys],
        }
        status, response = self._post(self._settings.encode_url, body, self._session)
        if status in _EXPIRED_STATUSES:
            self._session = self._log_in()
            status, response = self._post(
                self._settings.encode_url, body, self._session
            )
        try:
            return [
                (item or {}).get("encoded_value")
                for item in response["data"]["batch_results"]
            ]
        except (KeyError, TypeError, AttributeError):
            raise TokenServiceError(
                f"the token service gave no usable reply (status {status})"
            ) from None

    def _log_in(self) -> str:
        credentials = {
            "role_id": self._settings.role_id,
            "secret_id": self._settings.secret_id,
        }
        status, response = self._post(self._settings.login_url, credentials, None)
        try:
            return response["auth"]["client_token"]
        except (KeyError, TypeError):
            raise TokenServiceError(
                f"the login to the token service failed (status {status})"
            ) from None

    def _post(
        self, url: str, body: dict[str, Any], session: str | None
    ) -> tuple[int, Any]:
        for attempt in range(RETRIES + 1):
            if attempt:
                sleep(BACKOFF_SECONDS * 2 ** (attempt - 1))
            try:
                status, response = self._transport(self._settings, url, body, session)
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                last_error = type(error).__name__
                continue
            if status not in RETRY_STATUSES:
                return status, response
            last_error = f"status {status}"
        raise TokenServiceError(
            f"the token service failed {RETRIES + 1} times, last with {last_error}"
        )


def http_service(
    settings: ServiceSettings, transport: Transport = post_json
) -> BatchService:
    """Create an HTTP-backed token service with authentication and retries."""
    return BatchService(
        lambda: ServiceClient(settings, transport).encode,
        connections=settings.connections,
    )
