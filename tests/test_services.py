"""Tests for the token services. Credentials and URLs are dummy values, and no network requests are sent."""

import io
import json
import urllib.error

import pytest
from pyspark.sql.functions import col, lpad

from cardveil.errors import ConfigurationError, TokenServiceError
from cardveil.plans.tokens import mint_tokens_ff1
from cardveil.services import configured, remote
from cardveil.services.configured import FF1_SECRET_FILE, configured_service
from cardveil.services.ff1 import FF1Service
from cardveil.services.remote import BatchService, ServiceClient, ServiceSettings
from tests.support import (
    FF1_SECRET,
    VISA,
    key_of,
    get_query_plan,
    rows,
    run_sql,
    session_settings,
    table,
)

# Key, tweak and expected ciphertexts from NIST's published FF1 test vectors for radix 10.
SAMPLE_KEY = "2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F7F036D6F04FC6A94"
SAMPLE_TWEAK = "39383736353433323130"
FF1_TEST_VECTORS = [
    (16, "", "2433477484"),
    (16, SAMPLE_TWEAK, "6124200773"),
    (24, "", "2830668132"),
    (24, SAMPLE_TWEAK, "2496655549"),
    (32, "", "6657667009"),
    (32, SAMPLE_TWEAK, "1001623463"),
]

SETTINGS = ServiceSettings(
    "https://t.invalid/in",
    "https://t.invalid/encode",
    "role-1",
    "secret-1",
    {"profile": "p"},
)


@pytest.mark.parametrize(("key_bytes", "tweak", "expected"), FF1_TEST_VECTORS)
def test_ff1_matches_nist_test_vectors(spark, key_bytes, tweak, expected):
    service = FF1Service(
        bytes.fromhex(SAMPLE_KEY)[:key_bytes], bytes.fromhex(tweak), digits=10
    )
    assert rows(
        service.mint(table(spark, "card_key string", ("0123456789",))), "token"
    ) == [(expected,)]


def make_reference_ff1(spark, secret: bytes):
    """Return a function that FF1-encrypts one 16-digit number with no tweak, using the JVM's AES as the block cipher."""
    crypto = spark._jvm.javax.crypto
    aes = crypto.Cipher.getInstance("AES/ECB/NoPadding")
    aes.init(crypto.Cipher.ENCRYPT_MODE, crypto.spec.SecretKeySpec(secret, "AES"))
    encrypted_params = int.from_bytes(
        aes.doFinal(bytes([1, 2, 1, 0, 0, 10, 10, 8, 0, 0, 0, 16, 0, 0, 0, 0]))
    )

    def encrypt(card_key: str) -> str:
        left, right = int(card_key[:8]), int(card_key[8:])
        for round_index in range(10):
            block = aes.doFinal(
                (encrypted_params ^ (round_index << 32 | right)).to_bytes(16)
            )
            left, right = right, (left + int.from_bytes(block[:8])) % 10**8
        return f"{left:08}{right:08}"

    return encrypt


def test_ff1_generates_unique_16_digit_token_per_key(spark, awkward_dir):
    token_pairs = rows(mint_tokens_ff1(spark, awkward_dir))
    values = run_sql(
        "SELECT unnest([card_no, account_no]) FROM card_auths", awkward_dir
    )[0].to_pylist()
    encrypt = make_reference_ff1(spark, FF1_SECRET)
    assert token_pairs == [
        (key, encrypt(key)) for key in sorted(set(map(key_of, values)) - {None})
    ]
    assert len({token for _, token in token_pairs}) == len(token_pairs)
    assert all(len(token) == 16 and token.isdigit() for _, token in token_pairs)
    assert token_pairs[0] == ("0000000000000000", "2769449929752245")


def test_ff1_is_a_permutation(spark):
    keys_df = spark.range(20_000).select(
        lpad(col("id").cast("string"), 6, "0").alias("card_key")
    )
    assert (
        FF1Service(bytes(16), digits=6).mint(keys_df).select("token").distinct().count()
        == 20_000
    )


def test_ff1_secret_is_not_exposed_in_query_plans_or_repr(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(configured, "_supplied", configured.Services())
    (tmp_path / "secret").write_text(f"{SAMPLE_KEY}\n")
    with session_settings(spark, {FF1_SECRET_FILE: str(tmp_path / "secret")}):
        service = configured_service(spark)
    tokens_df = service.mint(table(spark, "card_key string", (VISA,)))
    tokens_df.collect()
    debug_output = (
        get_query_plan(tokens_df, "extended")
        + get_query_plan(tokens_df, "formatted")
        + repr(service)
    ).upper()
    assert (
        service.secret == bytes.fromhex(SAMPLE_KEY)
        and SAMPLE_KEY[:8] not in debug_output
    )


@pytest.mark.parametrize("content", [None, "", "not hexadecimal", "00112233"])
def test_missing_or_invalid_secret_raises_configuration_error(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "secret").write_text(content)
    with pytest.raises(ConfigurationError):
        FF1Service.from_file(spark, str(tmp_path / "secret"))


def test_batch_service_fills_batches_and_matches_tokens_by_position(spark):
    service = BatchService(
        lambda: lambda keys: [f"{key}/{len(keys)}" for key in keys], connections=1
    )
    tokens_df = service.mint(
        spark.range(remote.REQUEST_KEYS + 5).selectExpr("string(id) as card_key")
    )
    responses_df = tokens_df.selectExpr(
        "split(token, '/')[0] = card_key as paired", "int(split(token, '/')[1]) as size"
    )
    assert rows(responses_df.groupBy("paired", "size").count()) == [
        (True, 5, 5),
        (True, 100_000, 100_000),
    ]


def test_truncated_response_leaves_remaining_tokens_null(spark):
    service = BatchService(lambda: lambda keys: keys[:-1], connections=1)
    assert (
        service.mint(spark.range(3).selectExpr("string(id) as card_key"))
        .filter("token is null")
        .count()
        == 1
    )


class ScriptedTransport:
    """Fake transport that records calls and replays canned responses or exceptions in order."""

    def __init__(self, *responses):
        self.answers, self.calls = list(responses), []

    def __call__(self, settings, url, body, session_token):
        self.calls.append((url, body, session_token))
        if isinstance(response := self.answers.pop(0), Exception):
            raise response
        return response


def make_login_response(session_token: str):
    return 200, {"auth": {"client_token": session_token}}


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    delays = []
    monkeypatch.setattr(remote, "sleep", delays.append)
    return delays


def test_client_retries_with_backoff_and_renews_session(pauses):
    response = 200, {
        "data": {"batch_results": [{"encoded_value": "t"}, {"error": "no"}, None]}
    }
    transport = ScriptedTransport(
        (503, None),
        TimeoutError(),
        make_login_response("first"),
        (403, None),
        make_login_response("second"),
        response,
    )
    assert ServiceClient(SETTINGS, transport).encode(["1", "2", "3"]) == [
        "t",
        None,
        None,
    ]
    assert pauses == [0.3, 0.6]
    expected_body = {
        "profile": "p",
        "batch_input": [{"value": "1"}, {"value": "2"}, {"value": "3"}],
    }
    assert transport.calls[-1] == (SETTINGS.encode_url, expected_body, "second")


@pytest.mark.parametrize(
    "answers",
    [
        [(400, None)],
        [(500, None)] * 4,
        [make_login_response("s"), (200, {"errors": [VISA]})],
        [make_login_response("s"), *[OSError(VISA)] * 4],
    ],
    ids=["login refused", "service down", "odd reply", "connection lost"],
)
def test_errors_do_not_leak_card_numbers_or_credentials(pauses, answers):
    with pytest.raises(TokenServiceError) as exc_info:
        ServiceClient(SETTINGS, ScriptedTransport(*answers)).encode([VISA])
    assert not any(
        sensitive_value in f"{exc_info.value} {SETTINGS}"
        for sensitive_value in (VISA, "role-1", "secret-1")
    )


def test_post_json_sends_json_body_and_bearer_token(monkeypatch):
    def fake_urlopen(request, **_):
        if request.full_url != SETTINGS.encode_url:
            raise urllib.error.HTTPError(request.full_url, 404, "not found", {}, None)
        response = io.BytesIO(
            json.dumps(
                [json.loads(request.data), request.get_header("Authorization")]
            ).encode()
        )
        response.status = 200
        return response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert remote.post_json(SETTINGS, SETTINGS.encode_url, {"a": 1}, "s") == (
        200,
        [{"a": 1}, "Bearer s"],
    )
    assert remote.post_json(SETTINGS, SETTINGS.login_url, {}, None) == (404, None)
