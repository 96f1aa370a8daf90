"""Save and load fitted models so later snapshots can be scored without retraining."""

from pyspark.ml import PipelineModel

from certloom.sinks.folders import Load, OutputFolder


def save_model(model: PipelineModel | None, load: Load) -> None:
    """Save a model as part of a load. Write nothing if it is None (insufficient training data)."""
    if model is not None:
        model.save(load.path("model"))


def load_model(output: OutputFolder) -> PipelineModel | None:
    """Load the model from the latest training run published to this folder, or None if it saved no model."""
    if not output.loads():
        raise FileNotFoundError(f"No training has been published in {output.path}")
    paths = output.paths("model")
    return PipelineModel.load(paths[-1]) if paths else None
