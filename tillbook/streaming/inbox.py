"""Landing directory for a source's incoming files."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import split
from pyspark.sql.types import StructType

from tillbook.functions.csv_fields import ISO_DATE
from tillbook.sources import files
from tillbook.sources.store import WRITE_OPTIONS, get_read_options
from tillbook.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory for one `source` table: Parquet, or CSV with a header and `date_format` dates.

    A *delivery* is one file, or one directory of part files, that appears in the inbox atomically.
    If a job requires *complete* loads, all rows of a load must be in the same delivery.
    """

    spark: SparkSession
    folder: str
    source: str
    file_format: str = "parquet"
    date_format: str = ISO_DATE

    def deliver(self, rows: DataFrame) -> None:
        """Write rows to a hidden staging path and rename it, so that runs never see partial data."""
        delivery_name = f"delivery-{uuid4().hex}"
        staging_path = f"{self.folder}/_{delivery_name}"
        if self.file_format == "csv" and "invoice_date" in rows.columns:
            rows = rows.withColumn(
                "invoice_date", F.date_format("invoice_date", self.date_format)
            )
        rows.write.save(
            staging_path, self.file_format, **WRITE_OPTIONS[self.file_format]
        )
        files.reveal(self.spark, staging_path, f"{self.folder}/{delivery_name}")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of incoming rows, each tagged with its `delivery` name."""
        files.make_folder(self.spark, self.folder)
        depth = len(re.split("/+", files.qualify_path(self.spark, self.folder)))
        schema = StructType.fromDDL(SCHEMAS[self.source])
        options = {
            **get_read_options(self.file_format, schema),
            "dateFormat": self.date_format,
            "recursiveFileLookup": True,
            # By default Spark silently skips files more than a week older than the newest one.
            "maxFileAge": "36500d",
        }
        stream_df = self.spark.readStream.load(
            self.folder, self.file_format, schema, **options
        )
        return stream_df.withColumn(
            "delivery", split("_metadata.file_path", "/+")[depth]
        )
