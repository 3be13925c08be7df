"""How much the shuffles of a DataFrame's plan wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _nodes(plan):
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        inner = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        inner = [plan.plan()]
    else:
        children = plan.children()
        inner = [children.apply(i) for i in range(children.size())]
    for child in inner:
        yield from _nodes(child)


def shuffled_bytes(df: DataFrame) -> int:
    """Runs ``df`` and returns the bytes that its shuffles wrote."""
    df.collect()
    total = 0
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
    return total
