"""A directory of versioned tables."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsieve.errors import DataQualityError
from claimsieve.operators.parallel import run_in_parallel
from claimsieve.sources.files import Location
from claimsieve.sources.raw_table import RawTable
from claimsieve.sources.versioned import Table, Version


class Warehouse:
    """Tables under a root directory, accessed by name: ``warehouse["claims_scored"].read()``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.location = Location(spark, root)

    def __getitem__(self, name: str) -> Table:
        return self.raw if name == "claims_raw" else Table(self.location / name)

    @property
    def raw(self) -> RawTable:
        """The ``claims_raw`` table."""
        return RawTable(self.location / "claims_raw")

    def replace_together(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, Version]:
        """Overwrite several tables with a shared tag, staging all of them before publishing any."""
        write_tasks = [
            partial(self[name].stage, df, (partition_by or {}).get(name, ()))
            for name, df in tables.items()
        ]
        staged = dict(
            zip(tables, run_in_parallel(self.spark, *write_tasks), strict=True)
        )
        tag = uuid.uuid4().hex
        return {
            name: self[name].publish(version, tag) for name, version in staged.items()
        }

    def read_together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read tables from one ``replace_together`` call. Raise if only some were published."""
        versions = {name: self[name].published() for name in names}
        if len({version.tag for version in versions.values()}) > 1:
            raise DataQualityError(
                f"{', '.join(names)} stem from different runs; publish again"
            )
        return {name: self[name].read(version) for name, version in versions.items()}
