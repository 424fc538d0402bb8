"""Message topics backed by Kafka, or by a directory of message records when no broker is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tidewatch.sinks.tables import VERSION_COL, Table
from tidewatch.streaming.job import StreamJob

KAFKA_SCHEME = "kafka://"

# Session configs with this prefix, such as spark.tidewatch.kafka.security.protocol, are passed to the Kafka client.
KAFKA_CONF_PREFIX = "spark.tidewatch.kafka."

# Approximate size of a shop message. Used to convert byte limits, as Kafka limits micro-batches by message count.
MESSAGE_BYTES = 64

# The columns that Spark's Kafka connector reads and writes.
MESSAGE_SCHEMA = "topic string, key binary, value binary"


def to_keyless_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Encode each ``line`` as is into a UTF-8 message. Null keys distribute the messages across all partitions."""
    return lines.select(
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

    servers: str
    name: str

    def publish(self, lines: DataFrame, load_id: str) -> None:
        """Publish the lines. Kafka cannot deduplicate by ``load_id``, so delivery is at-least-once."""
        to_keyless_messages(lines, self.name).write.save(
            format="kafka", **self.client_options(lines.sparkSession)
        )

    def client_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the brokers and the session's Kafka configs. Using configs keeps credentials off the command line."""
        kafka_conf = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(KAFKA_CONF_PREFIX)
        }
        options = {
            f"kafka.{name.removeprefix(KAFKA_CONF_PREFIX)}": value
            for name, value in kafka_conf.items()
        }
        return options | {"kafka.bootstrap.servers": self.servers}

    def consumer_options(self, job: StreamJob, group_id: str) -> dict[str, str]:
        """Return consumer options. Concurrent jobs must not share ``group_id``. Offsets are in the job's checkpoint."""
        options = {
            "subscribe": self.name,
            "kafka.group.id": group_id,
            "startingOffsets": "latest",
        }
        if (max_bytes := job.settings.bytes_per_batch) is not None:
            options["maxOffsetsPerTrigger"] = str(max(max_bytes // MESSAGE_BYTES, 1))
        return self.client_options(job.spark) | options

    def subscribe(self, job: StreamJob, group_id: str) -> DataFrame:
        """Stream the ``line`` of each message sent since the job first ran, with its partition and offset."""
        messages = (
            job.spark.readStream.format("kafka")
            .options(**self.consumer_options(job, group_id))
            .load()
        )
        return messages.select(
            "partition", "offset", col("value").cast("string").alias("line")
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a table of message records in ``<folder>/<name>``."""

    folder: str
    name: str

    def messages(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.folder}/{self.name}", MESSAGE_SCHEMA)

    def publish(self, lines: DataFrame, load_id: str) -> None:
        """Write the lines as messages. The write is idempotent per ``load_id``."""
        self.messages(lines.sparkSession).write(
            to_keyless_messages(lines, self.name), load_id
        )

    def subscribe(self, job: StreamJob, group_id: str) -> DataFrame:
        """Stream the ``line`` of each message published since the job first subscribed with ``group_id``."""
        table = self.messages(job.spark)
        version_at_subscription = job.remembered(
            f"joined-{group_id}-{self.name}", table.latest_version()
        )
        version = regexp_extract(
            "_metadata.file_path", rf".*/{VERSION_COL}=(\d+)/", 1
        ).cast("int")
        return (
            job.read_files(table.location.path, "parquet", table.schema)
            .where(version > version_at_subscription)
            .select(col("value").cast("string").alias("line"))
        )


def open_topic(address: str, name: str) -> KafkaTopic | FolderTopic:
    """Return the topic ``name`` at ``address``, which is ``kafka://host:port[,host:port]`` or a directory."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(address.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(address, name)
