"""Resolve the token service for the built-in queries. There is no default: queries that need one fail without it.

Services are registered programmatically with :func:`register_services`. Otherwise they are resolved from the Spark
session config, which holds only file paths and never the secrets themselves.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cardveil.errors import ConfigurationError
from cardveil.services import TokenService
from cardveil.services.ff1 import FF1Service
from cardveil.services.remote import BatchService, ServiceSettings, http_service

FF1_SECRET_FILE = "spark.cardveil.ff1SecretFile"
SERVICE_SETTINGS_FILE = "spark.cardveil.serviceSettingsFile"


@dataclass(frozen=True)
class Services:
    """Available token services by type, listed in order of precedence."""

    custom: TokenService | None = None
    remote: BatchService | None = None
    ff1: FF1Service | None = None


_supplied = Services()


def register_services(services: Services) -> Services:
    """Register process-wide services that override the session config, and return the previous registry."""
    global _supplied
    previous, _supplied = _supplied, services
    return previous


def configured_ff1(spark: SparkSession) -> FF1Service:
    """Return the registered FF1 service, or build one from the secret file in the session config."""
    return _supplied.ff1 or FF1Service.from_file(
        spark, _require_configured_file(spark, FF1_SECRET_FILE, "--ff1-secret")
    )


def configured_remote(spark: SparkSession) -> BatchService:
    """Return the registered remote service, or build one from the settings file in the session config."""
    if _supplied.remote:
        return _supplied.remote
    return http_service(
        ServiceSettings.from_file(
            _require_configured_file(spark, SERVICE_SETTINGS_FILE, "--service-settings")
        )
    )


def configured_service(spark: SparkSession) -> TokenService:
    """Return a registered service, falling back to the session's remote service and then its FF1 service."""
    if registered := _supplied.custom or _supplied.remote or _supplied.ff1:
        return registered
    if spark.conf.get(SERVICE_SETTINGS_FILE, None):
        return configured_remote(spark)
    if spark.conf.get(FF1_SECRET_FILE, None):
        return configured_ff1(spark)
    raise ConfigurationError(
        f"name a token service with --service-settings or --ff1-secret, or in {SERVICE_SETTINGS_FILE} "
        f"or {FF1_SECRET_FILE}"
    )


def _require_configured_file(spark: SparkSession, setting: str, option: str) -> str:
    if path := spark.conf.get(setting, None):
        return path
    raise ConfigurationError(
        f"this job needs a file named with {option}, or in {setting}"
    )
