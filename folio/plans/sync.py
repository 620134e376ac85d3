"""Keeping an analytics copy of the shop's tables equal to the nightly export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from folio.sources.tables import once_per_id
from folio.sources.versions import Version, VersionStore

REPORT = "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


def compared(export: DataFrame, stored: DataFrame, counts: Observation) -> DataFrame:
    """``export``, counting on the way how many of its ids are new, different or equal in ``stored``,
    and how many are only there. All columns are compared exactly; null equals null."""
    columns = [c for c in export.columns if c != "id"]
    row = lambda side: F.struct(*columns).alias(side)
    both = export.select("id", row("new"), F.lit(True).alias("exported")).join(
        stored.select("id", row("old"), F.lit(True).alias("kept")), "id", "full")
    new, old = F.col("exported").isNotNull(), F.col("kept").isNotNull()
    same = F.col("new").eqNullSafe(F.col("old"))
    seen = both.observe(counts, F.count_if(new & ~old).alias("inserted"), F.count_if(new & old & ~same).alias("updated"),
                        F.count_if(old & ~new).alias("deleted"), F.count_if(new & old & same).alias("unchanged"))
    return seen.where(new).select("id", "new.*").select(export.columns)


def warehouse_sync(store: VersionStore, export: dict[str, DataFrame], run: str) -> DataFrame:
    """Make the current version of ``store`` equal to ``export`` and report the changes per table.

    Rows that repeat an id count once. Each table is compared while it is written, so its rows
    are shuffled once. Tables with changes take the new data; the others keep their data
    folders. All are published together as one version, and none if nothing has
    changed. A table that the store lacks is new as a whole; tables that only the store
    holds stay as they are.
    """
    before = store.current() or Version(0, "")
    stored = lambda name: store.read(before, name) if name in before.parts else export[name].limit(0)
    counts = {name: Observation(name) for name in export}
    written = store.write({name: compared(once_per_id(rows), stored(name), counts[name]) for name, rows in export.items()})
    found = [(name, *(counts[name].get[c] for c in ("inserted", "updated", "deleted", "unchanged"))) for name in export]
    stale = [name for name, inserted, updated, deleted, _ in found if inserted or updated or deleted or name not in before.parts]
    take = lambda version, names: Version(0, "", {n: version.parts[n] for n in names}, {n: version.schemas[n] for n in names})
    if stale:
        store.publish(run, take(before, [name for name in before.parts if name not in stale]), take(written, stale))
    store.discard(take(written, [name for name in export if name not in stale]))
    return store.spark.createDataFrame(found, REPORT)
