"""Base class, input schemas and helpers shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

PURCHASE_SCHEMA = (
    "sold_on DATE, customer_id BIGINT, product_id STRING, received_at TIMESTAMP_NTZ"
)
VISIT_SCHEMA = "user_id STRING, business_id STRING, visited_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"


class StreamJob(ABC):
    """A job that streams from a landing directory and maintains durable tables under ``folder``.

    Micro-batch ``n`` reads version ``n - 1`` of the job's tables and writes version ``n``. When
    Spark retries a batch after a restart, tables that already have that version skip it and the
    others compute it from the same state, giving exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        **trigger_options: object,
    ) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.source(reader, landing_dir)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all available files in the landing directory, then stop."""
        self.start(landing_dir, files_per_batch, availableNow=True).awaitTermination()


def read_parquet_stream(
    reader: DataStreamReader, landing_dir: str, schema: str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories."""
    return (
        reader.schema(schema).option("recursiveFileLookup", True).parquet(landing_dir)
    )
