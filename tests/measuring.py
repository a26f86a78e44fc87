"""Helpers for collecting metrics from Spark physical plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadloom.runtime import rebind_to_session, clone_session


def sum_plan_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over operators whose name starts with the given prefix."""
    session = clone_session(df.sparkSession, {"spark.sql.adaptive.enabled": False})
    plan = rebind_to_session(df, session)._jdf.queryExecution().executedPlan()
    plan.execute().count()

    def sum_subtree(node) -> int:
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator_prefix)
            else 0
        )
        children = node.children()
        return value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    return sum_subtree(plan)
