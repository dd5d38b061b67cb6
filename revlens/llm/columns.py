"""Operations that return documents with the columns they came with, whatever those are called."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(*own: str) -> Callable:
    """For an operation from documents to documents that uses only the columns ``own``: all others have
    neutral names while it runs, so that none clashes with a column that it adds for its own use."""

    def wrap(operation: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operation)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            names = [c if c in own else f"other {i}" for i, c in enumerate(docs.columns)]
            return operation(docs.toDF(*names), *args, **kwargs).toDF(*docs.columns)

        return run

    return wrap
