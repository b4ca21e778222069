"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from jobflow.session import configure
from jobflow.sources.files import Location

_TASK_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory.

    A single file that may have only one row group is repartitioned, as one core would otherwise process all its texts.
    """
    path = f"{data_dir}/{name}.parquet"
    df = configure(spark).read.parquet(path)
    location = Location(spark, path)
    if (
        location.is_folder()
        or not 2 * _TASK_BYTES <= location.size() <= _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(
        min(location.size() // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    )
