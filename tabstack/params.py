"""Helpers for declaring ``pyspark.ml`` stages with persistable params."""

import json
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str, converter: Callable | None = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments. Subclasses add their own ``defaults``."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        for cls in reversed(type(self).__mro__):
            self._setDefault(**vars(cls).get("defaults", {}))
        self._set(**params)

    def get(self, name: str) -> Any:
        return self.getOrDefault(name)

    def settings(self) -> dict[str, Any]:
        """Return all explicitly set or default param values, keyed by name."""
        return {key.name: value for key, value in self.extractParamMap().items()}


def describe_stage(stage: Params) -> dict[str, Any]:
    """Return the class name and params of any ``pyspark.ml`` stage as a JSON-serializable dict."""
    param_values = {key.name: value for key, value in stage.extractParamMap().items()}
    return json.loads(
        json.dumps({"class": type(stage).__name__, **param_values}, default=str)
    )
