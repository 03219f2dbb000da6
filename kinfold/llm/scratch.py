"""Clean up a step's temporary tables and shuffle files when the step finishes."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame

from kinfold.session import temporary_settings
from kinfold.workspace import materialize, short_lived_tables

# Once a table is materialized, its upstream shuffle files are never read again and can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        outer_context = copy_context()
        with short_lived_tables(), temporary_settings(
            df.sparkSession, _SHUFFLE_CLEANUP_CONF
        ):
            return outer_context.run(materialize, step(df, *args))

    return wrapper
