"""A streaming source that lists landing files. Spark's built-in file source skips names starting with `_` or `.`."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from loanloom.entities import Entity
from loanloom.sources.deliveries import entity_of
from loanloom.sources.files import StoredFile, list_files_at, list_folders_at
from loanloom.sources.hadoop import qualify_path


def watch_landing(spark: SparkSession, landing: str, entity: Entity) -> DataFrame:
    """Return a stream that emits all the entity's loadable files as `StoredFile` rows whenever the listing changes."""
    spark.dataSource.register(_LandingSource)
    return spark.readStream.format(_LandingSource.name()).load(
        landing=qualify_path(spark, landing), folder=entity.folder
    )


class _LandingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "loanloom_landing"

    def schema(self) -> str:
        return "name string, location string, size long, modified_ns long"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _LandingReader(self.options["landing"], self.options["folder"])


class _LandingReader(DataSourceStreamReader):
    def __init__(self, landing: str, folder: str):
        self._landing, self._folder = landing, folder

    def initialOffset(self) -> dict:
        return {"listing": hashlib.sha256().hexdigest()}

    def latestOffset(self) -> dict:
        digest = hashlib.sha256()
        for delivery in list_folders_at(self._landing):
            for file in self._files(delivery):
                digest.update(repr(file.name).encode())
        return {"listing": digest.hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(delivery) for delivery in list_folders_at(self._landing)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return map(tuple, self._files(partition.value))

    def _files(self, delivery: str) -> list[StoredFile]:
        folder = f"{delivery}/{self._folder}"
        return [
            file
            for file in list_files_at(f"{self._landing}/{folder}", prefix=f"{folder}/")
            if entity_of(file.name)
        ]
