"""Helpers for inspecting physical plans."""

from pyspark.sql import DataFrame


def count_left_input_shuffles(df: DataFrame) -> int:
    """Count the shuffles on the plan's leftmost branch, which carries the document text."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    num_shuffles = 0
    while node.children().nonEmpty():
        num_shuffles += node.nodeName() == "Exchange"
        node = node.children().head()
    return num_shuffles
