"""Recovery drills: stop a job at the worst moment and start it again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from aisleflow.tables import BatchId


class PlannedStop(Exception):
    """Ends a run on purpose."""


def stop_after_first_batch(*starters: Callable[..., StreamingQuery]) -> None:
    """Run jobs until each has stored a batch that its checkpoint doesn't yet count as done.

    Their next run has to replay that batch, and then do the rest. Each starter takes the argument ``after_batch``.
    """

    def stop(batch: BatchId) -> None:
        raise PlannedStop(f"Recovery drill: stopping after batch {batch.number}")

    queries = [start(after_batch=stop) for start in starters]
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
