"""SparkSession setup and default configuration for pixeltwin jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs have hundreds of short stages, which would thrash the codegen cache at its default size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams would otherwise accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(app_name: str = "pixeltwin") -> SparkSession:
    """Return the active session or create one. Settings passed to ``spark-submit`` override the defaults."""
    if (active_session := SparkSession.getActiveSession()) is not None:
        return active_session
    # SparkConf only picks up spark-submit settings after the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in {"spark.app.name": app_name, **DEFAULTS}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
