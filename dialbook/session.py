"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Master, resource sizing and spark.checkpoint.dir are configured through spark-submit.
_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active Spark session, or create one."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF).getOrCreate()
