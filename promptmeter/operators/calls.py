"""Error metrics over the combined requests + errors frame in one aggregate.

The model filter for errors is "models seen in requests". Instead of a
semi-join between two scans, calls are grouped once by (model, keys) with
separate error and request counts; a window over that small aggregate (one
row per model and key) then tells which models have requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.config import API_ERROR, API_REQUEST
from promptmeter.operators.filters import DEFAULT, Filters

def is_error() -> Column:
    return F.col("kind") == F.lit(API_ERROR)


def is_request() -> Column:
    return F.col("kind") == F.lit(API_REQUEST)


def model_selected(f: Filters) -> Column:
    cond = F.col("model").isNotNull()
    if f.models is not None:
        cond = cond & F.col("model").isin(list(f.models))
    return cond


def selected_errors_by(calls: DataFrame, keys: list[str], f: Filters = DEFAULT) -> DataFrame:
    """``model, keys..., errors``: error counts per model and key for the selected models."""
    sel = calls.where(model_selected(f))
    per = sel.groupBy("model", *[F.when(is_error(), F.col(k)).alias(k) for k in keys]).agg(
        F.count_if(is_error()).alias("errors"), F.count_if(is_request()).alias("_requests"))
    has_requests = F.sum("_requests").over(Window.partitionBy("model")) > 0
    return (per.withColumn("_has", has_requests)
            .where(F.col("_has") & (F.col("errors") > 0))
            .select("model", *keys, "errors"))


def errors_of_used_models(calls: DataFrame, key: str, f: Filters = DEFAULT) -> DataFrame:
    """``key, errors`` over the selected models that have requests, for keys with very many values such as error texts.

    The models come from an aggregate of their own, so that the keys of one model aren't gathered in one task.
    """
    selected = calls.where(model_selected(f))
    used = selected.where(is_request()).select("model").distinct()
    per = selected.where(is_error()).groupBy("model", key).agg(F.count(F.lit(1)).alias("errors"))
    return per.join(used, "model", "left_semi").groupBy(key).agg(F.sum("errors").alias("errors"))


def per_model_counts(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """``model, requests, errors`` for selected models that have requests."""
    per = calls.where(model_selected(f)).groupBy("model").agg(
        F.count_if(is_request()).alias("requests"), F.count_if(is_error()).alias("errors"))
    return per.where(F.col("requests") > 0)
