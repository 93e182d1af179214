"""Alerts for users whose spend of a day exceeds a budget, from telemetry that arrives late and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import COST_SUM_TYPE, cost_value
from promptmeter.operators import ingest
from promptmeter.operators.tables import attr
from promptmeter.sources import storage

RESULT = "user_id string, alert_ts timestamp, alert_cost_usd decimal(38,12), final_cost_usd decimal(38,12), day date"


class BudgetAlerts:
    """Alerts under ``root``, kept up to date by ``process(batch, batch_id)``.

    Each micro-batch stores its model calls by day under its own id, so that
    one applied again changes nothing, and judges the days anew that it adds
    to. Only ``arrivedAt`` tells what was known when; how the feed is stored or
    cut into micro-batches doesn't matter.
    """

    def __init__(self, spark: SparkSession, root: str, budget_usd: str = "0.50", prefix: str = config.BODY_PREFIX):
        self.spark = spark
        self.calls, self.days = f"{root.rstrip('/')}/calls", f"{root.rstrip('/')}/days"
        self.budget = F.lit(budget_usd).cast(COST_SUM_TYPE)
        self.prefix = prefix

    def _requests(self, batch: DataFrame) -> DataFrame:
        body = ingest.body_of(config.API_REQUEST, self.prefix)
        parsed = ingest.parse_batches(batch, keep=("arrivedAt",), bodies=(body,))
        return ingest.well_formed(parsed, self.prefix, keep=("message", "arrivedAt")).where(F.col("body") == body)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        calls = (self._requests(batch).where("user_id IS NOT NULL AND event_date IS NOT NULL")
                 .groupBy("log_id", F.sha2("message", 256).alias("digest"), "user_id", F.col("event_date").alias("day"),
                          cost_value(attr("cost_usd")).alias("cost_usd")).agg(F.min("arrivedAt").alias("arrived")))
        storage.overwrite_partitions(calls.withColumn("_batch", F.lit(batch_id)), self.calls, ["day", "_batch"])
        if not storage.child_names(self.spark, self.calls):
            return
        stored = self.spark.read.parquet(self.calls)
        touched = [row["day"] for row in stored.where(F.col("_batch") == batch_id).select("day").distinct().collect()]
        if touched:
            storage.overwrite_partitions(self._judge(stored.where(F.col("day").isin(touched))), self.days, "day")

    def _judge(self, calls: DataFrame) -> DataFrame:
        """Per user and day, when the known cost first exceeded the budget (NULL: never), the cost then and in the end."""
        once = calls.groupBy("log_id", "digest", "user_id", "day", "cost_usd").agg(F.min("arrived").alias("arrived"))
        instants = once.groupBy("user_id", "day", "arrived").agg(F.coalesce(F.sum("cost_usd"), F.lit(0)).cast(COST_SUM_TYPE).alias("cost"))
        so_far = Window.partitionBy("user_id", "day").orderBy("arrived").rowsBetween(Window.unboundedPreceding, 0)
        known = instants.withColumn("known", F.sum("cost").over(so_far).cast(COST_SUM_TYPE))
        first = F.min(F.when(F.col("known") > self.budget, F.struct("arrived", "known")))
        return known.groupBy("user_id", "day").agg(first.alias("first"), F.sum("cost").cast(COST_SUM_TYPE).alias("final_cost_usd")).select(
            "user_id", F.timestamp_millis("first.arrived").alias("alert_ts"), F.col("first.known").alias("alert_cost_usd"), "final_cost_usd", "day")

    def alerts(self) -> DataFrame:
        if not storage.child_names(self.spark, self.days):
            days = self.spark.createDataFrame([], RESULT)
        else:
            days = self.spark.read.schema(RESULT).parquet(self.days)
        return days.where("alert_ts IS NOT NULL").select("user_id", "day", "alert_ts", "alert_cost_usd", "final_cost_usd")
