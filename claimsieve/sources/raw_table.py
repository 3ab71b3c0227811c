"""The raw claims table, with corrections from the feed merged on read.

A merge stores only the latest message per claim, so write volume scales with the feed. Reads
combine those messages with the loaded rows of unchanged claims. Once enough messages have
accumulated, they are compacted into the base table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsieve.errors import DataQualityError
from claimsieve.operators.scratch import materialise_if_needed
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, CLAIMS_RAW, VERSION_ORDER
from claimsieve.sources.keyed import KeyedTable
from claimsieve.sources.versioned import Table, Version


def apply_latest_messages(raw_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply each claim's latest message to the raw rows. Unchanged rows keep all their columns."""
    latest_df = materialise_if_needed(latest_df)
    unchanged_df = attach(raw_df, latest_df.select(CLAIM), [CLAIM], "left_anti")
    upserts_df = latest_df.filter(~col("is_void")).select(*CLAIMS_RAW.names, "msg_id")
    return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)


class RawTable(Table):
    """Raw claims with corrections, which also apply to later appends and are reset on replace."""

    def companion(self, name: str) -> Table:
        """Return an auxiliary table scoped to the current load. A reload starts a new one."""
        return Table(
            self.location.parent / name / self.published().marks.get("origin", "")
        )

    def messages(self) -> KeyedTable:
        """Return the table of the latest feed message per claim, including voids."""
        return KeyedTable(self.companion("winning_messages"), [CLAIM], VERSION_ORDER)

    def pending(self) -> dict[str, int]:
        """Return row counts for the ``messages`` parts not yet compacted into the base table."""
        version = self.messages().table.current()
        compacted_parts = self.published().marks.get("folded", ())
        return (
            {
                part: n
                for part, n in version.parts.items()
                if part not in compacted_parts
            }
            if version
            else {}
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the claims with corrections applied, or only the base rows of a given ``version``."""
        base_df = super().read(version or self.published())
        if version or not (pending_parts := self.pending()):
            return base_df
        latest_df = self.messages().read()
        messages_table = self.messages().table
        if pending_parts != messages_table.published().parts:
            pending_df = messages_table.read(
                messages_table.published().with_parts(pending_parts)
            )
            latest_df = latest_df.join(pending_df, CLAIM, "left_semi")
        return apply_latest_messages(base_df, latest_df)

    def paths(self, version: Version | None = None) -> list[str]:
        if version is None and self.pending():
            raise DataQualityError(
                "claims_raw has pending corrections: read() it, or fold() it"
            )
        return super().paths(version)

    def input_paths(self) -> list[str]:
        """Return all data paths that ``read`` depends on."""
        messages_table = self.messages().table
        return self.paths(self.published()) + (
            messages_table.paths() if self.pending() else []
        )

    def extend(self, staged: Version, without=(), **marks) -> Version:
        return super().extend(staged, without, **marks, folded=[])

    def fold(self) -> None:
        """Compact all corrections into the base table without changing the result of ``read``."""
        if self.pending():
            compacted_parts = list(self.messages().table.published().parts)
            marks = self.published().marks | {"folded": compacted_parts}
            self.publish(replace(self.stage(self.read()), marks=marks))
