"""A Spark session tuned for the library. Every job also runs on a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Joins are written so that adaptive query execution can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job generates more classes than the default codegen cache holds, so a rerun would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
# For each overridden setting, its original value followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    conf = (
        SparkConf()
        .setAppName("kinfold")
        .setAll(list({**RECOMMENDED_CONF, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts may overlap across threads; the last to exit restores them."""
    with ExitStack() as stack:
        for name, value in settings.items():
            _override_conf(spark, name, value)
            stack.callback(_release_conf_override, spark, name, value)
        yield


def _override_conf(spark: SparkSession, name: str, value: str) -> None:
    with _settings_lock:
        values = _conf_overrides.get((spark, name)) or [spark.conf.get(name, None)]
        spark.conf.set(name, value)
        _conf_overrides[spark, name] = [*values, value]


def _release_conf_override(spark: SparkSession, name: str, value: str) -> None:
    with _settings_lock:
        original, *overrides = _conf_overrides.pop((spark, name))
        overrides.remove(value)
        if overrides:
            _conf_overrides[spark, name] = [original, *overrides]
            spark.conf.set(name, overrides[-1])
        elif original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)
