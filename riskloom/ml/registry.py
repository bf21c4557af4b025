"""File-based model registry with numbered versions.

``versions/<n>.json``
    The manifest: trees, ordered feature names, input schema, settings and metrics. It is written
    last and is immutable, so registering a version is atomic.
``fitted/<id>/``
    Fill values, label dictionaries and frequency tables.
``stages/<n>.json``
    A snapshot of every version's stage after the n-th transition, which doubles as an audit trail.
"""

import logging
import re
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.model import FraudModel
from riskloom.ml.preparation import Preparation
from riskloom.ml.trees import BoostedTrees
from riskloom.operators.frames import from_records
from riskloom.operators.sampling import StratifiedSplit
from riskloom.operators.versions import ACTIVE_STAGES
from riskloom.schema import VERSION
from riskloom.settings import Settings
from riskloom.sources import files

_log = logging.getLogger(__name__)

NO_STAGE = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (*ACTIVE_STAGES, ARCHIVED)


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    root: str

    def _numbers(self, subdir: str) -> list[int]:
        filenames = files.list_names(self.spark, f"{self.root}/{subdir}")
        return sorted(
            int(match[1])
            for name in filenames
            if (match := re.fullmatch(r"(\d+)\.json", name))
        )

    def _manifest(self, version: str) -> dict[str, Any]:
        try:
            return files.read_json_record(
                self.spark, f"{self.root}/versions/{version}.json"
            )
        except FileNotFoundError:
            raise LookupError(
                f"the registry {self.root} has no version {version}"
            ) from None

    def versions(self) -> list[str]:
        """Return all versions in ascending numeric order."""
        return [str(number) for number in self._numbers("versions")]

    def stages(self) -> dict[str, str]:
        snapshot_ids = self._numbers("stages")
        snapshot = (
            files.read_json_record(
                self.spark, f"{self.root}/stages/{snapshot_ids[-1]}.json"
            )
            if snapshot_ids
            else {}
        )
        return {version: snapshot.get(version, NO_STAGE) for version in self.versions()}

    def latest(self) -> str:
        """Return the highest version that is not archived."""
        active_versions = [
            version
            for version, stage in self.stages().items()
            if stage in ACTIVE_STAGES
        ]
        if not active_versions:
            raise LookupError(
                f"the registry {self.root} has no model version to load; train one first"
            )
        return active_versions[-1]

    def deployed(self) -> str | None:
        """Return the production version, if any."""
        return next(
            (
                version
                for version, stage in self.stages().items()
                if stage == PRODUCTION
            ),
            None,
        )

    def serving(self) -> str:
        """Return the version to serve: the production version, falling back to the latest."""
        return self.deployed() or self.latest()

    def find(self, tag: str) -> str | None:
        """Return the newest version registered with ``tag``, if any."""
        return next(
            (
                version
                for version in reversed(self.versions())
                if self._manifest(version)["tag"] == tag
            ),
            None,
        )

    def set_stage(self, version: str, stage: str) -> None:
        """Transition a version to a stage. Promoting it to production archives the previous production version."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        snapshot_id = max(self._numbers("stages"), default=0) + 1
        stages = self.stages()
        if version not in stages:
            raise LookupError(f"the registry {self.root} has no version {version}")
        if stages[version] != stage:
            archived = {
                other: ARCHIVED
                for other in stages
                if stages[other] == stage == PRODUCTION
            }
            updated_stages = stages | archived | {version: stage}
            files.create_record_atomically(
                self.spark, f"{self.root}/stages/{snapshot_id}.json", updated_stages
            )
            _log.info("moved version %s to the stage %s", version, stage)

    def register(
        self, model: FraudModel, version: int | None = None, tag: str | None = None
    ) -> FraudModel:
        """Save a model under ``version``, defaulting to the next one, and return it with its version set."""
        fitted_dir = f"fitted/{uuid.uuid4().hex}"
        model.preparation.save(f"{self.root}/{fitted_dir}")
        manifest = {
            "registered_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            "tag": tag,
            "fitted": fitted_dir,
            "input_schema": model.preparation.input_types,
            "feature_names": model.preparation.feature_names,
            "settings": model.settings.to_dict(),
            "split": model.split and asdict(model.split),
            "results": model.results,
            "history": model.history,
            "trees": model.trees.to_dict(),
        }
        version_number = version or max(self._numbers("versions"), default=0) + 1
        files.create_record_atomically(
            self.spark, f"{self.root}/versions/{version_number}.json", manifest
        )
        _log.info("registered version %d in %s", version_number, self.root)
        return replace(model, version=str(version_number))

    def load(self, version: str | int | None = None) -> FraudModel:
        """Load ``version``, defaulting to the latest, using only its saved artifacts."""
        version = str(version or self.latest())
        manifest = self._manifest(version)
        return FraudModel(
            preparation=Preparation.load(
                self.spark, f"{self.root}/{manifest['fitted']}"
            ),
            trees=BoostedTrees.from_dict(manifest["trees"]),
            settings=Settings().override(**manifest["settings"]),
            split=manifest["split"] and StratifiedSplit(**manifest["split"]),
            results=manifest["results"],
            history=manifest["history"],
            version=version,
        )

    def catalogue(self) -> DataFrame:
        """Return one row per version, with its stage, feature names and validation ranking metrics."""

        def build_record(version: str, stage: str) -> dict[str, Any]:
            manifest = self._manifest(version)
            registered_at = datetime.fromisoformat(manifest["registered_at"])
            return (
                manifest
                | manifest["results"]
                | {VERSION: version, "stage": stage, "registered_at": registered_at}
            )

        return from_records(
            self.spark,
            (build_record(version, stage) for version, stage in self.stages().items()),
            f"{VERSION} string, stage string, registered_at timestamp_ntz, feature_names array<string>,"
            " roc_auc double, average_precision double",
        )
