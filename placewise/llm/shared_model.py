"""Broadcast a trained model to the executors."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Model = TypeVar("Model")


class SharedModel(Generic[Model]):
    """Broadcast wrapper for a dataclass model of bounded size.

    The fields are broadcast once, while the class is serialized with each task.
    """

    def __init__(self, spark: SparkSession, model: Model):
        self._kind = type(model)
        self._fields = spark.sparkContext.broadcast(vars(model))

    @property
    def value(self) -> Model:
        """Rebuild the model from its broadcast fields, on the driver or an executor."""
        return self._kind(**self._fields.value)
