"""SparkSession setup and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# A task holds one Python worker per Arrow operator (five or more in a redaction job), and each worker needs several
# times its batch size in memory. Spark's defaults let a batch grow with its partition, up to 10,000 rows or 64 MB.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}

SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth the extra shuffle it may cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing costs far more per byte than Spark assumes, so limit coalescing to keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the input, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_derived_sessions: WeakKeyDictionary[SparkSession, dict[frozenset, SparkSession]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("inkmask").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Return a session for reading text: ``spark`` if it sets an Arrow batch byte limit, otherwise a clone that does."""
    return _get_derived_session(spark, SMALL_BATCH_SETTINGS)


def with_default_settings(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return ``df`` with ``defaults`` applied to downstream queries for any settings its session leaves unset.

    The original session and its other jobs are unaffected. If needed, ``df`` is rebound to a clone of that session.
    """
    spark = df.sparkSession
    if (derived_session := _get_derived_session(spark, defaults)) is spark:
        return df
    # Dropping a view uncaches any equivalent plan. The no-op filter ensures that no cached plan matches.
    df.where("true").createGlobalTempView(view_name := f"inkmask_{uuid4().hex}")
    try:
        return derived_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_derived_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    current_conf = spark.conf.getAll
    if defaults.keys() <= current_conf.keys():
        return spark
    cache_key = frozenset({**defaults, **current_conf}.items())
    session_cache = _derived_sessions.setdefault(spark, {})
    if cache_key not in session_cache:
        # Unlike a new session, a clone also inherits builder-only settings, such as the shared directory.
        derived_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for conf_key in defaults.keys() - current_conf.keys():
            derived_session.conf.set(conf_key, defaults[conf_key])
        session_cache[cache_key] = derived_session
    return session_cache[cache_key]
