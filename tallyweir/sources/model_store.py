"""Model persistence, with metadata recording the save time, training data hash and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.ml import Model, classification, regression
from pyspark.sql import DataFrame

from tallyweir.concurrency import run_together
from tallyweir.errors import UnknownModel
from tallyweir.models.boosting import BoostedTrees
from tallyweir.models.forest import ClassForest
from tallyweir.models.softmax import SoftmaxModel
from tallyweir.models.trees import Trees
from tallyweir.sources import files
from tallyweir.sources.slots import Slots
from tallyweir.sources.tables import create_small_df
from tallyweir.sources.warehouse import Warehouse, validate_name

_METADATA_FILE = "metadata.json"
_CUSTOM_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (BoostedTrees, ClassForest, SoftmaxModel)
}
_LISTING_SCHEMA = "name string, saved_at string, data_hash string, metrics map<string, double>, items array<string>, generation int"


@dataclass(frozen=True)
class Artifact:
    """JSON-serialisable settings stored with an optional fitted model or lookup table."""

    settings: Mapping[str, Any] = field(default_factory=dict)
    model: Model | Trees | SoftmaxModel | None = None
    table: DataFrame | None = None


class ModelStore:
    """Stores named bundles of artifacts in a warehouse. A bundle is committed once its metadata is written."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/models"

    def save(
        self,
        name: str,
        artifacts: Mapping[str, Artifact],
        data_hash: str,
        metrics: Mapping[str, float | None],
    ) -> None:
        """Save a bundle. Any previous version stays active until the new one is fully written."""
        slots = self._slots(name)
        files.write_json(self._spark, f"{slots.spare}/{_METADATA_FILE}", {})
        run_together(
            {
                key: partial(self._save_item, slots.spare, key, artifact)
                for key, artifact in artifacts.items()
            }
        )
        metadata = {
            "name": name,
            "saved_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            "data_hash": data_hash,
            "metrics": {
                key: None if value is None else float(value)
                for key, value in metrics.items()
            },
            "items": list(artifacts),
        }
        slots.switch(self._spark, _METADATA_FILE, metadata)

    def metadata(self, name: str) -> dict:
        """Return a bundle's name, save time, data hash, metrics, artifact names and generation."""
        return self._saved(name).marker

    def load(self, name: str) -> dict[str, Artifact]:
        """Load all artifacts in a bundle."""
        bundle_dir, metadata, _ = self._saved(name)
        return {key: self._load_item(bundle_dir, key) for key in metadata["items"]}

    def listing(self) -> DataFrame:
        """Return the metadata of all saved bundles, sorted by name."""
        bundle_metadata = [
            self._slots(name).marker
            for name in files.list_subdirs(self._spark, self._root)
        ]
        return create_small_df(
            self._spark,
            [list(metadata.values()) for metadata in bundle_metadata if metadata],
            _LISTING_SCHEMA,
        )

    def _slots(self, name: str) -> Slots:
        return Slots.of(
            self._spark, f"{self._root}/{validate_name(name)}", _METADATA_FILE
        )

    def _saved(self, name: str) -> Slots:
        slots = self._slots(name)
        if not slots.marker:
            raise UnknownModel(
                f"no saved model {name!r} in {self._root}; run the job that trains it first"
            )
        return slots

    def _save_item(self, bundle_dir: str, key: str, artifact: Artifact) -> None:
        path = f"{bundle_dir}/{validate_name(key)}"
        manifest = {
            "settings": dict(artifact.settings),
            "model_class": None,
            "has_table": artifact.table is not None,
        }
        if artifact.model is not None:
            if isinstance(artifact.model, Trees | SoftmaxModel):
                artifact.model.save(self._spark, f"{path}/model")
            else:
                artifact.model.write().overwrite().save(f"{path}/model")
            manifest["model_class"] = type(artifact.model).__name__
        if artifact.table is not None:
            artifact.table.write.mode("overwrite").parquet(f"{path}/table")
        files.write_json(self._spark, f"{path}/item.json", manifest)

    def _load_item(self, bundle_dir: str, key: str) -> Artifact:
        path = f"{bundle_dir}/{validate_name(key)}"
        manifest = files.read_json(self._spark, f"{path}/item.json")
        model = None
        if manifest["model_class"] in _CUSTOM_MODEL_CLASSES:
            model = _CUSTOM_MODEL_CLASSES[manifest["model_class"]].load(
                self._spark, f"{path}/model"
            )
        elif manifest["model_class"]:
            ml_module = (
                classification
                if hasattr(classification, manifest["model_class"])
                else regression
            )
            model = getattr(ml_module, manifest["model_class"]).load(f"{path}/model")
        table = (
            self._spark.read.parquet(f"{path}/table") if manifest["has_table"] else None
        )
        return Artifact(manifest["settings"], model, table)
