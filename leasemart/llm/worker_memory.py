"""Cache expensive objects in a Python worker for the duration of one Spark stage.

Spark reuses Python workers, so objects left over from one stage reduce the executor memory available to later stages.
"""

import gc
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext

_CACHES = []


def cached_for_stage(load: Callable) -> Callable:
    """Cache the most recent result of `load` until the worker runs a different stage."""
    cached_fn = lru_cache(maxsize=1)(load)
    _CACHES.append(cached_fn)
    return cached_fn


def release_stale_caches() -> None:
    """Clear this worker's caches from other stages. Must run inside a task; repeat calls in a stage are no-ops."""
    _enter_stage(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    for cached_fn in _CACHES:
        cached_fn.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
