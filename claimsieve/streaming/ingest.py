"""Streaming ingestion of claim files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimsieve.plans.ingest import append_deliveries
from claimsieve.sources.deliveries import number_lines, with_file_split
from claimsieve.sources.files import Location
from claimsieve.sources.folders import is_csv_source, list_sources, source_name
from claimsieve.streaming.feeds import BATCH_BYTES, build_file_stream_reader
from claimsieve.streaming.sinks import WRITER, StreamJob, merge_small_batches


class FileIngest(StreamJob):
    """Appends each new CSV file to ``claims_raw``, and its bad records to ``rejected_records``.

    Accepts and rejects the same files as a batch load. Files must appear atomically, for example
    through a rename that removes an ``.uploading`` suffix once the upload completes.
    """

    name = "claims_raw"

    def start(self, folder: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
        """Start ingesting files from ``folder``. Loaded records keep their source ``file_name``."""
        landing_dir = Location(self.warehouse.spark, folder)
        list_sources(landing_dir)
        lines_df = build_file_stream_reader(self.warehouse.spark, batch_bytes).text(
            folder, lineSep="\n"
        )
        lines_df = lines_df.filter(
            is_csv_source(source_name(col("_metadata.file_path"), landing_dir))
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            list_sources(landing_dir)
            append_deliveries(
                number_lines(batch_df, landing_dir), self.warehouse, WRITER, batch_id
            )
            merge_small_batches(self.table)
            merge_small_batches(self.warehouse["rejected_records"])

        return self._start(with_file_split(lines_df), process_batch)
