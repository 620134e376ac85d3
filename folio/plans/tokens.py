"""Session-token jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import tokens
from folio.sources.files import saved
from folio.sources.tables import Tables

PRUNE_AS_OF = 1640995200


def token_revoke_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The session token table built from the request log, with revocations applied, as written."""
    table = tokens.token_table(Tables(spark, tables_dir).shop_events)
    return saved(spark, {"tokens": table}, "token-revoke", target)["tokens"]


def token_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token use in the log: was the token already revoked (or never issued)?"""
    return tokens.token_status(Tables(spark, tables_dir).shop_events)


def token_prune_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The token table without tokens that expired before PRUNE_AS_OF, as written."""
    table = tokens.token_prune(tokens.token_table(Tables(spark, tables_dir).shop_events), PRUNE_AS_OF)
    return saved(spark, {"tokens": table}, "token-prune", target)["tokens"].select("jti", "user_identity", "expires")
