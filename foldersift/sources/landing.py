"""Landing folders, where collectors write files of listing pages and audit entries."""

from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from foldersift.schemas import Table
from foldersift.sources.filesystem import Location
from foldersift.sources.scratch import SCRATCH_COMPRESSION, create_scratch_folder

# Raw service payloads, valid or not, are stored in string fields. A JSON line that doesn't match
# the schema means the file itself is corrupt, and skipping it would cause silent data loss.
_READ_OPTIONS = {
    "json": {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)},
    "parquet": {},
}
_WRITE_OPTIONS = {
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "parquet": {},
}

FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class Landing:
    """A folder of JSON Lines or Parquet with the schema of ``table``, read as a batch or stream.

    ``files`` restricts batch reads to the given URLs. ``compression`` is the codec used for writes.
    """

    spark: SparkSession
    folder: str
    table: Table
    file_format: str = "json"
    files: tuple[str, ...] | None = None
    compression: str | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, table: Table, file_format: str = "parquet"
    ) -> Self:
        """Create an empty landing folder that is deleted on application exit."""
        # Leave JSON Lines uncompressed so that the files stay splittable.
        codec = SCRATCH_COMPRESSION if file_format == "parquet" else None
        return cls(
            spark,
            create_scratch_folder(spark, "landing"),
            table,
            file_format,
            compression=codec,
        )

    def deliver(self, df: DataFrame) -> Self:
        writer = df.select(*self.table.columns).write.options(
            **_WRITE_OPTIONS[self.file_format]
        )
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.save(self.folder, self.file_format, mode="append")
        return self

    def exists(self) -> bool:
        return Location(self.spark, self.folder).exists()

    def read(self) -> DataFrame:
        reader = self.spark.read.options(**_READ_OPTIONS[self.file_format])
        paths = (
            self.folder if self.files is None else [unquote(url) for url in self.files]
        )
        return reader.load(paths, self.file_format, self.table.ddl)

    def stream(self) -> DataFrame:
        """Read the folder as a stream, which may start before the first file arrives."""
        Location(self.spark, self.folder).make_folder()
        reader = self.spark.readStream.options(**_READ_OPTIONS[self.file_format])
        return reader.load(self.folder, self.file_format, self.table.ddl)
