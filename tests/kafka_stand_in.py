"""A fake data source with the options and schema of Spark's Kafka connector."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def make_fake_kafka_source() -> type[DataSource]:
    """Create a file-backed fake Kafka data source class.

    Each topic is a file with one message per line, in the directory given as the broker address.
    The classes are defined locally so they are pickled by value for Spark's Python workers.
    """

    def get_topic_path(options, topic_option):
        return Path(options["kafka.bootstrap.servers"], options[topic_option])

    class TopicWriter(DataSourceWriter):
        def __init__(self, file):
            self.file = file

        def write(self, rows):
            with self.file.open("ab") as topic_file:
                topic_file.writelines(bytes(row.value) + b"\n" for row in rows)
            return WriterCommitMessage()

    class TopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, file):
            self.file = file

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(self.file.read_bytes().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = self.file.read_bytes().splitlines()
            now = datetime.now(UTC)
            offsets = range(start["offset"], end["offset"])
            return iter(
                [(None, values[n], self.file.name, 0, n, now, 0) for n in offsets]
            )

    class TopicBatchReader(DataSourceReader):
        def __init__(self, file):
            self.stream = TopicStreamReader(file)

        def read(self, partition):
            return self.stream.read(self.stream.initialOffset())[0]

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka-stand-in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def writer(self, schema, overwrite):
            return TopicWriter(get_topic_path(self.options, "topic"))

        def reader(self, schema):
            return TopicBatchReader(get_topic_path(self.options, "subscribe"))

        def simpleStreamReader(self, schema):
            return TopicStreamReader(get_topic_path(self.options, "subscribe"))

    return FakeKafkaSource
