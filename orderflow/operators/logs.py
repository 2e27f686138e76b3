"""Service-log lookups and personal-data masking for the on-call assistant."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.pii import has_cpf, mask_cpf, redact
from orderflow.functions.temporal import ntz
from orderflow.operators.addresses import known_addresses, mask_addresses
from orderflow.sources import snapshots

LOG_COLUMNS = ["logged_at", "service", "host", "level", "message", "customer_address"]
_SPACE = " \t\n\r\x0b\x0c"
#: A whole number after the word erro, error or SQL, neither touching a further letter, digit or underscore.
_CODE = r"(?<![\p{L}\p{N}_])(?i:erro|error|sql)\s+(-?[0-9]+)(?![\p{L}\p{N}_])"


def recent_logs(logs: DataFrame, service: str, minutes: int, as_of: datetime) -> DataFrame:
    """One service's rows with ``as_of - minutes <= logged_at <= as_of``; repeats kept."""
    lo = as_of - timedelta(minutes=minutes)
    return logs.where((F.col("service") == F.lit(service))
                      & F.col("logged_at").between(ntz(lo), ntz(as_of))).select(*LOG_COLUMNS)


def mask_pii(logs: DataFrame, text_cols=("message",), redact_cols=("customer_address",)) -> DataFrame:
    """CPFs masked in ``text_cols`` and ``redact_cols`` redacted; other columns unchanged."""
    return logs.withColumns({**{c: mask_cpf(F.col(c)) for c in text_cols},
                             **{c: redact(F.col(c)) for c in redact_cols}})


def pii_exposure(logs: DataFrame) -> DataFrame:
    """Rows per service carrying a CPF or a customer address, and all rows."""
    return logs.groupBy("service").agg(
        F.count(F.when(has_cpf(F.col("message")), 1)).alias("cpf_rows"),
        F.count("customer_address").alias("address_rows"),
        F.count(F.lit(1)).alias("total_rows"))


def export_masked(logs: DataFrame, root: str, known_addresses_too: bool = False) -> DataFrame:
    """Publish the masked copy of ``logs`` as the newest version of the table at ``root``.

    It replaces the earlier export for readers once it's complete; a failed run
    leaves that one in place.  The new version is read back and returned.
    With ``known_addresses_too``, addresses that any row of ``logs`` has in its
    own column are masked inside messages as well.
    """
    masked = mask_pii(mask_addresses(logs, known_addresses(logs)) if known_addresses_too else logs).select(*LOG_COLUMNS)
    version = snapshots.publish(masked, root)
    return logs.sparkSession.read.schema(masked.schema).parquet(snapshots.version_path(root, version))


def error_rows(logs: DataFrame) -> DataFrame:
    """Rows of level ERROR, whatever its case and outer white space."""
    return logs.where(F.upper(F.btrim(F.col("level"), F.lit(_SPACE))) == F.lit("ERROR"))


def error_counts(logs: DataFrame) -> DataFrame:
    """Error rows per service and hour, and the distinct hosts among them."""
    return (error_rows(logs).groupBy("service", F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour"))
               .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("host").alias("hosts")))


def recurring_errors(logs: DataFrame, least_days: int = 2) -> DataFrame:
    """Errors of a service with the same wording, numbers aside, on at least ``least_days`` dates.

    The signature is the message's first line with every run of digits as one
    ``#``, so ids and taxpayer numbers neither split a group nor show.
    """
    first_line = F.regexp_extract("message", r"^[^\n\r]*", 0)
    signature = F.btrim(F.regexp_replace(first_line, "[0-9]+", "#"), F.lit(_SPACE))
    return (error_rows(logs).where(F.col("message").isNotNull()).groupBy("service", signature.alias("signature"))
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct(F.to_date("logged_at")).alias("days"), F.count_distinct("host").alias("hosts"),
                 F.min("logged_at").alias("first_seen"), F.max("logged_at").alias("last_seen"))
            .where(F.col("days") >= least_days))


def error_codes(text: Column) -> Column:
    """Distinct error codes that a text names, such as ``1205`` in "SQL 1205"."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_CODE), F.lit(1)))


def error_code_coverage(logs: DataFrame, runbooks: DataFrame) -> DataFrame:
    """Every error code in the logs, how often it occurs, and the runbooks that name it (maybe none)."""
    seen = (error_rows(logs).select("service", "logged_at", F.explode(error_codes(F.col("message"))).alias("code")).groupBy("code")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("service").alias("services"), F.max("logged_at").alias("last_seen")))
    named = (runbooks.select("doc_id", F.explode(error_codes(F.col("body"))).alias("code")).groupBy("code")
             .agg(F.sort_array(F.collect_set("doc_id")).alias("doc_ids")))
    return seen.join(named, "code", "left").withColumn("doc_ids", F.coalesce("doc_ids", F.array().cast("array<bigint>")))
