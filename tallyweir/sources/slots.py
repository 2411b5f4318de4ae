"""Double-buffered directory overwrites, so that a partial failure loses no data.

The directory has two slots. A slot is committed once it has its commit marker, a small JSON file written last.
The committed slot with the higher generation is active, and new data is written to the standby slot.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyweir.sources import files


class Slots(NamedTuple):
    """The active slot's path, its commit marker (empty if nothing is committed), and the standby slot's path."""

    in_use: str
    marker: dict
    spare: str

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, marker_name: str) -> Slots:
        """Resolve the active and standby slots of ``base_dir``, which need not exist."""
        markers = {
            path: files.read_json(spark, f"{path}/{marker_name}")
            for path in (f"{base_dir}/a", f"{base_dir}/b")
        }
        standby_path, active_path = sorted(
            markers, key=lambda path: markers[path].get("generation", 0)
        )
        return cls(active_path, markers[active_path], standby_path)

    def switch(self, spark: SparkSession, marker_name: str, marker: dict) -> None:
        """Commit the newly written standby slot, making it the active one."""
        generation = self.marker.get("generation", 0) + 1
        files.write_json(
            spark, f"{self.spare}/{marker_name}", {**marker, "generation": generation}
        )
