"""Tables with one row per key, for streams that update a small share of rows per micro-batch."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata.operators.dedup import deduplicate_by_key
from logstrata.sources.versioned import VersionedTable

# Compact a partition to drop its superseded rows after this many upserts into it.
UPSERTS_PER_REWRITE = 60
_VERSION, _REMOVED = "_version", "_removed"


class KeyedTable:
    """A merge-on-read table: upserts append changed rows and reads return the latest per key.

    A row's partition must be derivable from its key.
    """

    def __init__(self, changes: VersionedTable, key: Sequence[str]) -> None:
        self.changes = changes
        self.key = list(key)

    def upsert(
        self, df: DataFrame, removed: Column | bool = False, **metadata: Any
    ) -> None:
        """Upsert rows with unique keys, writing tombstones for those flagged as ``removed``."""
        version = F.lit(self.changes.version).cast("long")
        staged = self.changes.draft(
            df.withColumns({_VERSION: version, _REMOVED: F.lit(removed)})
        )
        counts = self.changes.facts.get("upserts", {})
        counts = counts | {name: counts.get(name, 0) + 1 for name in staged.paths}
        self.changes.commit(staged, upserts=counts, **metadata)
        if to_compact := [
            name for name, count in counts.items() if count >= UPSERTS_PER_REWRITE
        ]:
            rest = {
                name: count for name, count in counts.items() if name not in to_compact
            }
            self.changes.replace(
                to_compact, self._latest(self.changes.read(to_compact)), upserts=rest
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest(self.changes.read()).drop(_VERSION, _REMOVED)

    def look_up(
        self,
        partitions: Collection[str],
        schema: StructType,
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the current rows in ``partitions`` selected by ``key_filter``, if any.

        The filter must select by key. It runs before deduplication, so other rows aren't shuffled.
        """
        log_schema = (
            StructType([*schema]).add(_VERSION, "long").add(_REMOVED, "boolean")
        )
        return self._latest(
            key_filter(self.changes.read(partitions, log_schema))
        ).select(schema.names)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes, self.key, [_VERSION], last=True).where(
            ~F.col(_REMOVED)
        )
