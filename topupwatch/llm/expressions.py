"""Helpers for building complex expressions from Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, Spark re-evaluates an expression for every reference to it, and for every
    element when it is used inside a higher-order array function.
    """
    return transform(array(value), body)[0]
