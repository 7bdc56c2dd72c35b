"""The bronze layer: page envelopes stored as JSON files, partitioned by ingestion date."""

from collections.abc import Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import ENVELOPE, to_ddl
from quotelake.sources.files import Folder
from quotelake.sources.tables import empty_dataframe

# `extract_id` is null in envelopes that were not fetched by this lake's own extract job.
STORED_ENVELOPE = {"extract_id": "bigint", **ENVELOPE}

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    # By default, the JSON reader treats an envelope larger than 20 MB as a corrupt record.
    "maxStringLen": 2**31 - 1,
    # Other loaders name files after run IDs, whose colons the default local file system rejects.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_WRITE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Soft limit on input bytes per trigger. A backlog is split across multiple micro-batches.
MICRO_BATCH_BYTES = 16 << 30


class RawStore:
    """An append-only store laid out as `landing=<id>/ingestion_date=<day>/*.json.gz`.

    Files that other loaders put into `ingestion_date=<day>` at the top belong to it as well.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self._records = folder / "records"

    def land(self, envelopes: DataFrame, load_id: str) -> list[str]:
        """Write envelopes partitioned by `ingestion_date` and return the partition locations.

        Files are written to their final location, rebalanced to avoid small files. The load is
        committed once its marker points to them, and repeating a `load_id` writes nothing.
        """
        commit_marker = f"run-{quote(load_id, safe='')}.txt"
        if not (self._records / commit_marker).exists():
            attempt_folder = f"landing={uuid4().hex}"
            writer = envelopes.hint("rebalance", "ingestion_date").write.options(
                **_WRITE_OPTIONS
            )
            writer.partitionBy("ingestion_date").json(
                (self.folder / attempt_folder).url
            )
            self._records.create_text(commit_marker, attempt_folder)
        load_folder = self.folder / self._records.read_text(commit_marker)
        return [
            (load_folder / day).url
            for day in load_folder.names(prefix="ingestion_date=")
        ]

    def read(self, locations: Sequence[str] | None = None) -> DataFrame:
        """Read envelopes from the given files or folders, or from the whole store by default.

        A file holds one envelope per line, or a single line with an array of envelopes. A malformed
        line yields a row with only `file_key` set, which the loader then reports.
        """
        if locations is None:
            locations = self._all_folders()
        if not locations:
            return empty_dataframe(self.spark, STORED_ENVELOPE)
        reader = self.spark.read.schema(to_ddl(STORED_ENVELOPE)).options(
            **_READ_OPTIONS
        )
        return _with_file_key(reader.json(list(locations)))

    def watch(self, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Return a streaming DataFrame of existing and newly arriving envelopes.

        Files from uncommitted loads are also read, so the stream may contain duplicates.
        """
        reader = self.spark.readStream.schema(to_ddl(STORED_ENVELOPE))
        reader = reader.options(**_READ_OPTIONS, maxBytesPerTrigger=max_bytes)
        return _with_file_key(reader.json(f"{self.folder.url}/*=*"))

    def _all_folders(self) -> list[str]:
        names = self.folder.names(prefix="ingestion_date=")
        if self._records.exists():
            names += [
                name for (name,) in self.spark.read.text(self._records.url).collect()
            ]
        return [(self.folder / name).url for name in names]


def _with_file_key(envelopes: DataFrame) -> DataFrame:
    """Fill null `file_key` values with the source file path."""
    return envelopes.withColumn(
        "file_key", F.coalesce("file_key", "_metadata.file_path")
    )
