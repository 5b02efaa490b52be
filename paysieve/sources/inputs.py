"""Input tables, read with explicit schemas from `<data_dir>/<name>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from paysieve import schema
from paysieve.sources.files import HadoopFileSystem

FILES_PER_TRIGGER_SETTING = "spark.paysieve.filesPerTrigger"
DEFAULT_FILES_PER_TRIGGER = 10_000


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files over a week older than the latest."""
    files_per_trigger = spark.conf.get(
        FILES_PER_TRIGGER_SETTING, str(DEFAULT_FILES_PER_TRIGGER)
    )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as a single file or a directory of files."""

    name: str
    fields: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.fields.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        path = self.path(data_dir)
        if not HadoopFileSystem(spark, path).is_folder(path):
            # The streaming file source needs a directory or glob pattern, so match a single file with a glob.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        return create_file_stream_reader(spark).schema(self.ddl).parquet(path)


STAGED = InputTable("stg_transactions", schema.RAW_FIELDS)
DELIVERIES = InputTable("txn_batches", schema.DELIVERY_FIELDS)
LANDING_LINES = InputTable("landing_lines", schema.LANDING_LINE_FIELDS)
SCORE_LOG = InputTable("score_log", schema.SCORE_LOG_FIELDS)
MODEL_SETTINGS = InputTable("model_settings", schema.MODEL_SETTING_FIELDS)
