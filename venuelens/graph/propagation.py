"""Message passing for iterative algorithms: repeated joins of vertex values to cached edges."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from venuelens.operators.skew import Salting
from venuelens.session import cached


@contextmanager
def sending_along(
    edges: DataFrame, hubs: Salting | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins values keyed by ``id`` to that vertex's outgoing edges.

    The edges are partitioned and sorted by ``src`` once, with hubs salted across several tasks,
    and are never shuffled again. Values summed by ``dst`` are already partitioned for the next
    iteration, so each one costs a single shuffle of partially aggregated messages. Lost cache
    blocks are recomputed from the stored edges. The salting is computed unless ``hubs`` is given.
    """
    salting = hubs or Salting.measure(edges, "src")
    join_keys = salting.keys
    with cached(
        salting.spread(edges).repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        cached_edges.count()

        def send_messages(values: DataFrame) -> DataFrame:
            src_values = salting.replicate(values.withColumnRenamed("id", "src"))
            return cached_edges.join(src_values.hint("merge"), join_keys)

        yield send_messages
