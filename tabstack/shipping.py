"""Cached serialization for functions that are repeatedly sent to executors.

Task functions are pickled by value, along with everything they reference. Serializing a learner
this way takes longer than running a small Spark job.
"""

import pickle
from collections.abc import Callable
from functools import lru_cache, partial

from pyspark import cloudpickle


def preserialize(function: Callable) -> Callable:
    """Wrap a function or partial to reuse its pickle. Its code and closure must not change."""
    if isinstance(function, partial):
        return partial(
            _serialize_cached(function.func), *function.args, **function.keywords
        )
    return _serialize_cached(function)


class _SerializedFunction:
    """Callable wrapper that serializes a function once and unpickles as that function."""

    def __init__(self, function: Callable):
        self._function = function
        self._bytes = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self):
        return pickle.loads, (self._bytes,)


_serialize_cached = lru_cache(maxsize=64)(_SerializedFunction)
