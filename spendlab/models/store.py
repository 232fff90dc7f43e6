"""Model persistence, so that downstream jobs can score and report without refitting."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlab.models.linear import CodeLinearModel, LinearModel
from spendlab.models.trees import Node, TreeEnsemble
from spendlab.operators.encoding import Encoder
from spendlab.sources import files
from spendlab.sources.versioned import CommitLog


@dataclass(frozen=True)
class ModelSet:
    """Fitted models by name, with their training statistics and the encoder defining their slots."""

    encoder: Encoder
    models: dict[str, CodeLinearModel | TreeEnsemble]
    fit_seconds: dict[str, float]
    train_rows: int

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a prediction column named after each model. Requires the feature and code columns."""
        scored_df = self.encoder.dictionary.index(features_df)
        for name, model in self.models.items():
            scored_df = model.score(scored_df, name)
        return scored_df


def save_models(spark: SparkSession, model_set: ModelSet, path: str) -> None:
    """Save a model set atomically. Readers see the previous version, if any, until the commit."""
    version_dir = uuid.uuid4().hex
    model_set.encoder.save(f"{path}/{version_dir}/encoder")
    models = {
        name: _serialize_model(model, f"{path}/{version_dir}/{name}")
        for name, model in model_set.models.items()
    }
    train_stats = {
        "fit_seconds": model_set.fit_seconds,
        "train_rows": model_set.train_rows,
    }
    CommitLog(spark, f"{path}/versions").append(
        {"folder": version_dir, "models": models, **train_stats}
    )


def load_models(spark: SparkSession, path: str) -> ModelSet:
    """Load the latest model set committed by ``save_models``."""
    commit = CommitLog(spark, f"{path}/versions").latest()
    version_path = f"{path}/{commit['folder']}"
    models = {
        name: _deserialize_model(spark, fields, f"{version_path}/{name}")
        for name, fields in commit["models"].items()
    }
    encoder = Encoder.load(spark, f"{version_path}/encoder")
    return ModelSet(encoder, models, commit["fit_seconds"], commit["train_rows"])


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a numeric linear model, which needs no encoder, to a new JSON file."""
    files.create_json(spark, path, asdict(model))


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    """Load a model saved by ``save_linear``."""
    return LinearModel(**files.read_json(spark, path))


def _serialize_model(model: CodeLinearModel | TreeEnsemble, offsets_path: str) -> dict:
    """Return a model's JSON-serializable fields, writing its offsets, if any, to Parquet."""
    if isinstance(model, TreeEnsemble):
        return asdict(model)
    model.offsets.write.parquet(offsets_path)
    return {
        "numeric": asdict(model.numeric),
        "code": model.code,
        "stddevs": model.feature_stddevs,
    }


def _deserialize_model(
    spark: SparkSession, fields: dict, offsets_path: str
) -> CodeLinearModel | TreeEnsemble:
    if "trees" not in fields:
        numeric_model = LinearModel(**fields["numeric"])
        offsets_df = spark.read.parquet(offsets_path)
        return CodeLinearModel(
            numeric_model, fields["code"], offsets_df, fields["stddevs"]
        )
    trees = tuple(
        {int(node_id): Node(**node) for node_id, node in tree.items()}
        for tree in fields["trees"]
    )
    return TreeEnsemble(tuple(fields["features"]), trees, tuple(fields["weights"]))
