"""Broadcast an object so that it is sent to each Python worker only once."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, which workers may lack."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
