"""Keep generated code for wide expressions within the JVM's JIT method size limit."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles methods above this size, no matter how often they run.
MAX_COMPILED_BYTES = 8_000

_session_ref_counts: Counter[SparkSession] = Counter()
_previous_limits: dict[SparkSession, str] = {}
_conf_lock = Lock()


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Make Spark fall back from whole-stage codegen when a method is too large to JIT-compile.

    The setting is shared across threads, so the last thread to exit restores it.
    """
    with _conf_lock:
        if not _session_ref_counts[spark]:
            _previous_limits[spark] = previous_limit = spark.conf.get(
                HUGE_METHOD_LIMIT_CONF
            )
            spark.conf.set(
                HUGE_METHOD_LIMIT_CONF, min(int(previous_limit), MAX_COMPILED_BYTES)
            )
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                spark.conf.set(HUGE_METHOD_LIMIT_CONF, _previous_limits.pop(spark))
