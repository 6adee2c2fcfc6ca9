"""Side outputs collected while a job runs.

``observed_sum`` attaches an ``Observation`` to the mapped rows. Observed
metrics are merged from successful task results of the action that consumes
the rows, so a retried or speculative task is counted once, and the value is
read only after that action has finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def observed_sum(
    df: DataFrame,
    measure: str,
    initial: float = 10.0,
    mapper: Callable[[DataFrame], DataFrame] | None = None,
    sink: Callable[[DataFrame], None] | None = None,
    name: str = "observed",
) -> float:
    """Run a job over ``df`` and return ``initial`` plus the sum of ``measure``.

    ``mapper`` is the row mapping the job performs (default: identity) and
    ``sink`` consumes the mapped rows (default: Spark's no-op writer, which
    still evaluates every row). The observation sits directly under the sink,
    in the job's final stage.
    """
    obs = Observation(name)
    total = F.lit(float(initial)) + F.coalesce(F.sum(F.col(measure).cast("double")), F.lit(0.0))
    observed = df.observe(obs, total.alias(name))
    mapped = mapper(observed) if mapper else observed
    if sink is None:
        mapped.write.format("noop").mode("overwrite").save()
    else:
        sink(mapped)
    return float(obs.get[name])
