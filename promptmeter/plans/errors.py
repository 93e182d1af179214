"""Errors tab: failed model calls by status, model, attempt and message.

All queries here take errors of the selected models (models seen in
requests), every delivered copy counted, from the combined calls frame so
requests and errors are read in one pass.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.config import STATUS_MEANINGS, TOP_ERROR_MESSAGES
from promptmeter.functions import rounded_ratio
from promptmeter.operators.calls import errors_of_used_models, per_model_counts, selected_errors_by
from promptmeter.operators.filters import DEFAULT, Filters
from promptmeter.plans.models import model_error_counts


def error_kpis(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """One row: errors, distinct affected models and the error rate per hundred requests."""
    tot = per_model_counts(calls, f).agg(
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.count_if(F.col("errors") > 0).alias("affected_models"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"))
    return tot.select(
        "total_errors", "affected_models",
        rounded_ratio(F.col("total_errors") * 100, F.greatest(F.col("requests"), F.lit(1)), 2).alias("error_rate"))


def _errors_by(calls: DataFrame, key: str, f: Filters, alias: str | None = None) -> DataFrame:
    per = selected_errors_by(calls, [key], f)
    return per.groupBy(F.col(key).alias(alias or key)).agg(F.sum("errors").cast("bigint").alias("n"))


def errors_by_status(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Errors per status text (``undefined`` included), most frequent first."""
    return (_errors_by(calls, "status_code", f)
            .orderBy(F.col("n").desc(), F.col("status_code").asc_nulls_first()))


def errors_by_model(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    return (model_error_counts(calls, f)
            .orderBy(F.col("errors").desc(), F.col("model").asc()))


def errors_by_attempt(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Errors per retry attempt number, in numeric order, NULL first."""
    return _errors_by(calls, "attempt", f).orderBy(F.col("attempt").asc_nulls_first())


def top_error_messages(calls: DataFrame, f: Filters = DEFAULT, top: int = TOP_ERROR_MESSAGES) -> DataFrame:
    """The ``top`` most frequent exact error texts (whole texts, never truncated)."""
    return (errors_of_used_models(calls, "error", f).select(F.col("error").alias("error_msg"), F.col("errors").alias("n"))
            .orderBy(F.col("n").desc(), F.col("error_msg").asc_nulls_first()).limit(top))


def status_meaning(code):
    """Plain-language meaning of a status code text; NULL for other codes."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATUS_MEANINGS.items())])
    return F.when(code.isNotNull(), F.try_element_at(lookup, code))


def error_status_share(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """``errors_by_status`` with each code's meaning and share of all errors."""
    by = _errors_by(calls, "status_code", f)
    total = F.sum("n").over(Window.partitionBy())
    return by.select(
        "status_code", status_meaning(F.col("status_code")).alias("meaning"), "n",
        rounded_ratio(F.col("n") * 100, total, 2).alias("share_pct"),
    ).orderBy(F.col("n").desc(), F.col("status_code").asc_nulls_first())
