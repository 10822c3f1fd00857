"""Persist fitted models and their metrics so that later runs can score without retraining."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from closebook.storage.register import CommitLog, StagedWrite
from closebook.storage.tables import Table


class ModelStore:
    """Storage for one model: ``fitted`` holds its versions and ``quality`` its latest metrics."""

    def __init__(self, spark: SparkSession, out_dir: str, name: str):
        self.register = CommitLog(spark, f"{out_dir}/models/{name}/fitted")
        self.quality = Table(spark, f"{out_dir}/models/{name}/quality")

    def train(self, pipeline: Pipeline, examples: DataFrame) -> None:
        """Fit a pipeline and publish it as the current model."""
        staged_write = StagedWrite(self.register.new_write_id(), [""], examples.schema)
        pipeline.fit(examples).save(self.register.folder("", staged_write.write_id))
        self.register.publish(staged_write, staged_write.partitions)

    def load(self) -> PipelineModel:
        """Load the current model version."""
        _, (model_path,) = self.register.contents()
        return PipelineModel.load(model_path)
