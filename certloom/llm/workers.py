"""Per-worker caching of objects that are too expensive to rebuild for every task."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """Lazily build one instance per Python worker from broadcast arguments, which must be plain data of bounded size.

    The instance may hold caches, but results must not depend on them, as a new worker starts with empty caches.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *arguments):
        self.build = factory
        self.shelf = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use. Call from within a task."""
        cache = self.shelf.value
        if "built" not in cache:
            cache["built"] = self.build(*cache["arguments"])
        return cache["built"]
