"""Model registry: save and load models and their scoring artifacts by name and version."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from paysieve.functions.risk import THRESHOLD_PERCENTS
from paysieve.models.classifiers import Classifier
from paysieve.operators.evaluation import best_threshold
from paysieve.sources.tables import CommitFolder
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

FOREST_MODEL = "forest"
LOGISTIC_MODEL = "logistic"
BOOSTED_MODEL = "boosted"
PROMOTION_REPORT = "promotion"


def resolve_version(warehouse: Warehouse, version: str) -> str:
    """Resolve the `current` alias to the last promoted version, falling back to the default version."""
    if version != "current":
        return version
    return (warehouse.reported(PROMOTION_REPORT) or {}).get(
        "current_version", DEFAULT_VERSION
    )


def tune_threshold(scored: DataFrame) -> float:
    """Return the F1-optimal threshold on the scored test set, or the lowest candidate if the set is empty."""
    return best_threshold(scored).first().best_threshold or THRESHOLD_PERCENTS[0] / 100


@dataclass(frozen=True)
class ScoringModel:
    """A classifier with its alert threshold and the merchant category rates it was trained with."""

    classifier: Classifier
    threshold: float
    category_rates: DataFrame

    def save(
        self,
        warehouse: Warehouse,
        name: str,
        version: str,
        data_version: str | None = None,
    ) -> None:
        """Save all artifacts in one commit, so that readers never mix artifacts from different training runs.

        `data_version` identifies the stored features that the model was trained on, if any.
        """
        versions = _versions(warehouse, name)
        commit_dir = versions.begin(version)
        pipeline = self.classifier.pipeline
        if pipeline is not None:
            pipeline.save(f"{commit_dir}/pipeline")
        self.category_rates.write.parquet(f"{commit_dir}/category_rates")
        metadata = {
            "threshold": self.threshold,
            "predictors": self.classifier.predictors,
        }
        versions.finish(
            commit_dir,
            metadata | {"fitted": pipeline is not None, "data_version": data_version},
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str, version: str) -> "ScoringModel":
        versions = _versions(warehouse, name)
        commit = versions.tagged(version)
        metadata = versions.details(commit)
        pipeline = (
            PipelineModel.load(f"{commit.path}/pipeline")
            if metadata["fitted"]
            else None
        )
        rates = warehouse.spark.read.parquet(f"{commit.path}/category_rates")
        return cls(
            Classifier(pipeline, tuple(metadata["predictors"])),
            metadata["threshold"],
            rates,
        )

    @staticmethod
    def saved_threshold(warehouse: Warehouse, name: str, version: str) -> float:
        versions = _versions(warehouse, name)
        return versions.details(versions.tagged(version))["threshold"]

    @staticmethod
    def exists(warehouse: Warehouse, name: str, version: str) -> bool:
        return _versions(warehouse, name).newest(version) is not None


def _versions(warehouse: Warehouse, name: str) -> CommitFolder:
    return CommitFolder(warehouse.spark, warehouse.path(f"models.{name}"))
