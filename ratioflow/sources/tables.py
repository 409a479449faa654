"""Reading the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ratioflow.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``.  Raw tables are read with their fixed
    schema so a file with drifted types fails here and not in a mart."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if name in RAW_SCHEMAS:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in RAW_SCHEMAS}
