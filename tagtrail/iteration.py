"""State management for iterative jobs that run until convergence."""

from pyspark.sql import DataFrame, SparkSession

from tagtrail.session import new_work_folder_path
from tagtrail.sources.files import Folder


class IterationState:
    """Materializes the latest iteration's result as Parquet in the shared work directory.

    `checkpoint()` also truncates the lineage, but it preserves Catalyst's size estimate, which every join multiplies
    until planning takes longer than execution. Writing and re-reading the data resets the estimate to the actual size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, new_work_folder_path(spark))

    def advance(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back. The previous state, which `df` may depend on, is deleted after the write."""
        previous_names = list(self._folder.own)
        path = self._folder.path_of(self._folder.reserve("state"))
        df.write.parquet(path)
        for name in previous_names:
            self._folder.discard(name)
        return df.sparkSession.read.schema(df.schema).parquet(path)
