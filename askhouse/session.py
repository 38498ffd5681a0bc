"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "askhouse",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``options`` or spark-submit."""
    conf = SparkConf().setAll(list({**_DEFAULTS, **(options or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
