"""Spark session setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session that stores its files in ``temp_dir`` unless configured otherwise."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return spark
