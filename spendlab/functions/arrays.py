"""Helpers for expressions built from Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside an array function, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), func)[0]
