"""Record-validation jobs over ``user_pages``: envelopes, user records, errors, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.small import spread
from sluice.operators import validate
from sluice.session import new_run_dir
from sluice.sources import envelope
from sluice.sources.tables import read_table
from sluice.sources.stored import store

VALID_COLUMNS = ["page_id", "record_index", "id", "username", "email", "age", "is_active",
                 "signup_date", "country", "tier", "score", "tags"]


def pages(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "user_pages")


def split_pages(spark, tables_dir) -> DataFrame:
    """Pages split once into records or rejection reasons, kept in shared storage."""
    payloads = pages(spark, tables_dir).select("page_id", "payload")
    return store(envelope.split_pages(spread(payloads)).select("page_id", "split"), "pages")


def checked_records(split: DataFrame) -> DataFrame:
    return validate.check_records(envelope.envelope_records(split), validate.USER_SCHEMA, "record")


def valid_rows(checked: DataFrame) -> DataFrame:
    ok = checked.where(F.size("errors") == 0)
    return ok.select("page_id", "record_index",
                     *[F.col("v_" + n).alias(n) for n in validate.value_names(validate.USER_SCHEMA)])


def reject_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("errors") > 0).select("page_id", "record_index", "record",
                                                      "errors")


def error_rows(checked: DataFrame) -> DataFrame:
    return (checked.select("page_id", "record_index", F.explode("errors").alias("e"))
            .select("page_id", "record_index", "e.loc", "e.type"))


def json_envelope_scan(spark, tables_dir):
    return envelope.envelope_records(split_pages(spark, tables_dir))


def envelope_rejects(spark, tables_dir):
    return envelope.envelope_rejects(split_pages(spark, tables_dir))


def valid_users(spark, tables_dir):
    return valid_rows(checked_records(split_pages(spark, tables_dir)))


def rejected_users(spark, tables_dir):
    return reject_rows(checked_records(split_pages(spark, tables_dir)))


def validation_errors(spark, tables_dir):
    return error_rows(checked_records(split_pages(spark, tables_dir)))


def summary(checked: DataFrame) -> DataFrame:
    return checked.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.size("errors") == 0).alias("valid"),
                       F.count_if(F.size("errors") > 0).alias("invalid"))


def validation_summary(spark, tables_dir):
    return summary(checked_records(split_pages(spark, tables_dir)))


def validation_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Split, validate, write valid users, rejects, errors and page rejects; count."""
    out_dir = out_dir or new_run_dir(spark, "validation_report")
    split = split_pages(spark, tables_dir)
    checked = store(checked_records(split), "users")
    valid_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/valid_users")
    reject_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/rejected_users")
    error_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/validation_errors")
    envelope.envelope_rejects(split).write.mode("overwrite").parquet(f"{out_dir}/bad_pages")
    pages_row = split.agg(F.count(F.lit(1)).alias("pages"),
                          F.count_if(F.col("split.reason").isNotNull()).alias("bad_pages")).first()
    records_row = summary(checked).first()
    values = (pages_row["pages"], pages_row["bad_pages"], records_row["total"],
              records_row["valid"], records_row["invalid"])
    return spark.createDataFrame([values], "pages bigint, bad_pages bigint, records bigint, "
                                           "valid bigint, invalid bigint")


def validation_report(spark, tables_dir):
    return validation_report_job(spark, tables_dir)
