"""Column expressions shared by the operators (all built-in Spark expressions)."""

from promptmeter.functions.values import (
    COST_SUM_TYPE,
    COST_TYPE,
    count_value,
    cost_value,
    ieq,
    ratio,
    round_half_up,
    rounded_ratio,
)

__all__ = ["COST_SUM_TYPE", "COST_TYPE", "count_value", "cost_value", "ieq", "ratio",
           "round_half_up", "rounded_ratio"]
