"""Salted one-way pseudonyms for application ids."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SALT_BYTES = 32
PSEUDONYM_WIDTH = 16


def make_salt_column(spark: SparkSession, salt: str | None = None) -> Column:
    """Return the salt for one run as a column, generating a random salt if none is given.

    The salt is generated on the driver, so a retried task computes the same pseudonyms. It is wrapped in a
    scalar subquery because a literal would be exposed in query plans and event logs.
    """
    value = secrets.token_hex(SALT_BYTES) if salt is None else salt
    return spark.sql(
        "SELECT salt FROM VALUES (:value) AS secret(salt)", args={"value": value}
    ).scalar()


def pseudonymize_id(
    record_id: Column, salt: Column, width: int = PSEUDONYM_WIDTH
) -> Column:
    """Return the first `width` hex digits of the SHA-256 hash of "salt:id", treating a null id as an empty string."""
    salted = F.concat(salt, F.lit(":"), F.coalesce(record_id.cast("string"), F.lit("")))
    return F.substring(F.sha2(salted, 256), 1, width)
