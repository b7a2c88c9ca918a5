"""Entry points for the extract jobs."""

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from claimtide.sharing.deidentify import deidentify
from claimtide.sources.catalog import EXTRACTS, publish_table
from claimtide.staging import Staged

log = logging.getLogger(__name__)

# Session config key for the tokenization secret. Spark redacts its value in logs because the name contains "secret".
TOKEN_SECRET_CONF = "spark.claimtide.tokenSecret"


def deidentified_claims_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    secret: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Publish a claims extract with ids tokenized, dates generalized to years and rare combinations suppressed.

    ``secret`` defaults to the session's ``spark.claimtide.tokenSecret``. If neither is set, a random
    secret is generated, so the extract can only be linked to others from the same session.
    """
    staged = Staged(spark, source)
    extract = deidentify(
        staged.claims, staged.patients, secret or _get_token_secret(spark), min_patients
    )
    return publish_table(extract, target, EXTRACTS, "deidentified_claims")


def _get_token_secret(spark: SparkSession) -> str:
    if not spark.conf.get(TOKEN_SECRET_CONF, None):
        log.warning(
            "%s is not set, so these tokens will match those of this session only",
            TOKEN_SECRET_CONF,
        )
        spark.conf.set(TOKEN_SECRET_CONF, secrets.token_hex())
    return spark.conf.get(TOKEN_SECRET_CONF)
