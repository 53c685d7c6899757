"""Model persistence: a Spark ML pipeline (feature assembler and classifier) and its metadata."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession

from hearthscore.errors import ModelUnavailableError
from hearthscore.runtime import run_concurrently
from hearthscore.sources.files import exists
from hearthscore.sources.journal import Journal
from hearthscore.sources.layout import study_folder
from hearthscore.studies import Study

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedModel:
    """The result of loading a model folder. ``status`` is loaded, missing or broken."""

    status: str
    model: PipelineModel | None = None
    candidate: str | None = None
    auc: float | None = None
    version: int | None = None


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    folder: str,
    candidate: str | None = None,
    auc: float | None = None,
    version: int | None = None,
) -> None:
    """Save ``model`` to ``folder``. The previous model stays active until the write completes."""
    model_name = f"model-{uuid.uuid4().hex}"
    model.write().session(spark).save(f"{folder}/{model_name}")
    metadata = {"candidate": candidate, "auc": auc, "version": version}
    Journal(spark, folder).append({"model": model_name, "card": metadata})


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """Load a model from ``folder``, or raise :class:`ModelUnavailableError`.

    The folder may also be any pipeline saved by Spark ML that starts with a ``VectorAssembler``.
    """
    if not exists(spark, folder):
        raise ModelUnavailableError(folder, "missing")
    try:
        entry = Journal(spark, folder).latest() or {"model": "", "card": {}}
        model = PipelineModel.read().session(spark).load(f"{folder}/{entry['model']}")
        if not isinstance(model.stages[0], VectorAssembler):
            raise TypeError("The first stage does not list the features")
        return SavedModel("loaded", model, **entry["card"])
    except Exception as error:
        raise ModelUnavailableError(folder, "broken") from error


def try_load_model(spark: SparkSession, model_dir: str, study: Study) -> SavedModel:
    """Load a study's model. If it is missing or broken, log a warning and return that status."""
    try:
        saved_model = load_model(spark, study_folder(model_dir, study))
    except ModelUnavailableError as error:
        log.warning("%s: %s", study.name, error)
        return SavedModel(error.status)
    log.info("%s: model loaded", study.name)
    return saved_model


def load_models(
    spark: SparkSession, model_dir: str, studies: Sequence[Study]
) -> Mapping[Study, SavedModel]:
    """Load each study's model independently, so that a failed load disables only that study."""
    loaders = [partial(try_load_model, spark, model_dir, study) for study in studies]
    return dict(zip(studies, run_concurrently(spark, loaders)))
