"""Table metrics collected during a write, which avoids a separate scan."""

from pyspark.sql import Column, DataFrame, Observation


class WriteMetrics:
    """Aggregate metrics over the rows of a single write.

    Observe the DataFrame after its last shuffle. Spark counts each task in a job's final stage once
    regardless of retries, so the metrics are then exact even if executors are lost.
    """

    def __init__(self, *aggregates: Column):
        self._aggregates = {
            f"figure_{index}": expr for index, expr in enumerate(aggregates)
        }
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. Its rows are unchanged."""
        aliased_exprs = [expr.alias(name) for name, expr in self._aggregates.items()]
        return df.observe(self._observation, *aliased_exprs)

    def figures(self) -> list:
        """Return the value of each aggregate, blocking until the observed write completes."""
        observed = self._observation.get
        return [observed[name] for name in self._aggregates]


def observe_metrics(df: DataFrame, metrics: WriteMetrics | None) -> DataFrame:
    """Attach ``metrics`` to ``df`` if given; otherwise return ``df`` unchanged."""
    return metrics.watch(df) if metrics else df
