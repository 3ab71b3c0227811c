"""Versioned Parquet tables with atomic commits, following the write-audit-publish pattern.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to a new directory and is committed by a small numbered manifest listing the table's parts::

    <root>/<table>/data-<id>/part-....parquet
    <root>/<table>/_versions/000000007.json

An interrupted job leaves the previous version readable. Nothing is ever deleted;
``Table.superseded_paths`` lists the paths that a retention policy may remove. Concurrent writes to
the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from claimsieve.errors import MissingInputError
from claimsieve.operators.sizes import ROW_COUNT_OPTION
from claimsieve.sources.files import Location


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table.

    ``parts`` maps each data directory, relative to the table root, to its row count.
    ``key_digest`` is an order-independent checksum of the keys. ``tag`` identifies the inputs, so a
    restarted job can skip the rebuild. ``marks`` holds metadata preserved across appends: the first
    data directory under ``origin``, and the last batch ID committed by each writer.
    """

    parts: dict[str, int]
    schema: dict
    key_digest: int | None = None
    tag: str | None = None
    marks: dict = field(default_factory=dict)

    @property
    def n_rows(self) -> int:
        return sum(self.parts.values())

    def with_parts(self, parts: Mapping[str, int]) -> Version:
        """Return a version with the same schema containing only ``parts``."""
        return Version(dict(parts), self.schema)


class Table:
    """A versioned Parquet table."""

    def __init__(self, location: Location):
        self.location = location
        self._versions = location / "_versions"

    def current(self) -> Version | None:
        """Return the published version, or ``None`` if there is none."""
        version_number = self._last_number()
        return (
            Version(**json.loads(self._record(version_number).read_text()))
            if version_number
            else None
        )

    def published(self) -> Version:
        """Return the published version, or raise ``MissingInputError`` if there is none."""
        version = self.current()
        if version is None:
            raise MissingInputError(
                f"No table has been published at {self.location.path}"
            )
        return version

    def paths(self, version: Version | None = None) -> list[str]:
        """Return the Parquet directories of ``version``, defaulting to the published version."""
        return [
            f"{self.location.path}/{part}"
            for part in (version or self.published()).parts
        ]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the published version."""
        version = version or self.published()
        schema = StructType.fromJson(version.schema)
        reader = self.location.spark.read.schema(schema).option(
            ROW_COUNT_OPTION, version.n_rows
        )
        return reader.parquet(*self.paths(version)).selectExpr(*schema.names)

    def stage(
        self, df: DataFrame, partition_by: Sequence[str] = (), key: str | None = None
    ) -> Version:
        """Write ``df`` as a staged version, which is not visible to readers until published."""
        folder = f"data-{uuid.uuid4().hex}"
        metric_exprs = [count("*").alias("n_rows")]
        if key:
            metric_exprs.append(bit_xor(xxhash64(key)).alias("key_digest"))
        observation = Observation()
        writer = df.observe(observation, *metric_exprs).write
        writer.parquet(f"{self.location.path}/{folder}", partitionBy=list(partition_by))
        metrics = observation.get
        parts = {folder: metrics["n_rows"]}
        schema = df.schema.jsonValue()
        return Version(
            parts, schema, metrics.get("key_digest"), marks={"origin": folder}
        )

    def publish(self, version: Version, tag: str | None = None) -> Version:
        """Commit a staged version as the table's current version."""
        version = replace(version, tag=tag)
        self._record(self._last_number() + 1).write_text(json.dumps(asdict(version)))
        return version

    def replace(self, df: DataFrame, tag: str | None = None) -> Version:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself."""
        return self.publish(self.stage(df), tag)

    def extend(
        self, staged: Version, without: Collection[str] = (), **marks
    ) -> Version:
        """Append staged parts and drop those in ``without``, keeping existing columns and marks."""
        previous = self.current() or staged
        retained_parts = {
            part: n for part, n in previous.parts.items() if n and part not in without
        }
        columns = previous.schema["fields"] + staged.schema["fields"]
        schema = staged.schema | {
            "fields": list({c["name"]: c for c in columns}.values())
        }
        marks = staged.marks | previous.marks | marks
        return self.publish(Version(retained_parts | staged.parts, schema, marks=marks))

    def append(self, df: DataFrame) -> Version:
        """Append ``df`` without rewriting existing data."""
        return self.extend(self.stage(df))

    def holds(self, writer_id: str, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last batch committed by ``writer_id``."""
        version = self.current()
        return version is not None and version.marks.get(writer_id) == batch_id

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty table with ``schema`` if the table does not exist."""
        if self.current() is None:
            self.publish(Version({}, schema.jsonValue()))

    def superseded_paths(self) -> list[str]:
        """List unreferenced paths left by previous versions and unpublished writes."""
        version = self.current()
        active_parts = set(version.parts if version else ())
        parent_folders = {
            part.partition("/")[0] for part in active_parts
        } - active_parts
        entries = [name for name in self.location.names() if name not in parent_folders]
        for folder in sorted(parent_folders):
            entries += [f"{folder}/{name}" for name in (self.location / folder).names()]
        return [
            f"{self.location.path}/{entry}"
            for entry in entries
            if entry not in active_parts
        ]

    def _last_number(self) -> int:
        """Find the latest version number. Numbers have no gaps, so exponential search avoids a listing."""
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        version_numbers = range(upper_bound)
        return (
            bisect_left(
                version_numbers, True, upper_bound // 2 + 1, key=self._lacks_record
            )
            - 1
        )

    def _lacks_record(self, version_number: int) -> bool:
        return not self._record(version_number).exists()

    def _record(self, version_number: int) -> Location:
        return self._versions / f"{version_number:09d}.json"
