"""Load and save models and settings persisted as tables or files."""

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from pedalcast.errors import SettingsError, StoredModelError
from pedalcast.features.encoding import Term
from pedalcast.features.spec import Feature, FeatureSpec
from pedalcast.models.base import DemandModel
from pedalcast.models.leaf_masks import Split
from pedalcast.models.linear_model import INTERCEPT, LinearModel
from pedalcast.models.settings import GlmSettings, Settings, TreeSettings
from pedalcast.models.tree_model import MAX_NODES, TreeModel
from pedalcast.runtime import collect_bounded
from pedalcast.schema import FLAG_SOURCE_COLUMNS
from pedalcast.sources import files

MAX_TERMS = 100_000
SETTINGS_TYPES = {"glm": GlmSettings, "trees": TreeSettings}
MODEL_TYPES = {"glm": LinearModel, "trees": TreeModel}
MANIFEST_FILE = "models.json"

# Features that a model table can reference. Any other feature is treated as a missing value.
STORED_FEATURES = {
    feature.name: feature
    for feature in (
        *map(Feature, (*FeatureSpec().numeric, *FLAG_SOURCE_COLUMNS)),
        *FeatureSpec().waves(),
        Feature("holiday", level="No Holiday"),
    )
}


def linear_model_from_terms(terms_df: DataFrame) -> LinearModel:
    """Build a linear model from a table with columns ``feature``, ``fill_value``, ``center``,
    ``spread`` and ``coefficient``. A spread of 0 is treated as 1."""
    intercept, terms, coefficients = 0.0, [], []
    rows = collect_bounded(terms_df, MAX_TERMS, "the table of model terms")
    for row in sorted(rows, key=lambda row: row["feature"]):
        name, scale = row["feature"], row["spread"] or 1.0
        if name in STORED_FEATURES:
            terms.append(
                Term(STORED_FEATURES[name], row["fill_value"], row["center"], scale)
            )
            coefficients.append(row["coefficient"])
        else:
            constant = 1.0 if name == INTERCEPT else row["fill_value"]
            intercept += row["coefficient"] * (constant - row["center"]) / scale
    return LinearModel(intercept, terms, coefficients)


def tree_model_from_nodes(nodes_df: DataFrame) -> TreeModel:
    """Build a tree model from a table with columns ``tree_no``, ``node_no``, ``feature`` (null for
    leaves), ``threshold``, ``missing_left`` and ``leaf_value``."""
    feature_indices = {name: index for index, name in enumerate(STORED_FEATURES)}

    def parse_node(row: Row) -> Split | float:
        if row["feature"] is None:
            return row["leaf_value"]
        missing_left = row["missing_left"]
        if row["feature"] not in feature_indices:
            # An infinite threshold routes every value down the missing-value branch.
            return Split(0, math.inf if missing_left else -math.inf, missing_left)
        threshold = -math.inf if math.isnan(row["threshold"]) else row["threshold"]
        return Split(feature_indices[row["feature"]], threshold, missing_left)

    trees = defaultdict(dict)
    for row in collect_bounded(nodes_df, MAX_NODES, "the table of tree nodes"):
        trees[row["tree_no"]][row["node_no"]] = parse_node(row)
    return TreeModel(list(STORED_FEATURES.values()), trees)


def settings_from_table(params_df: DataFrame, model_name: str) -> Settings:
    """Read the ``glm`` or ``trees`` settings from a table of ``model`` and JSON ``params``."""
    matches = params_df.filter(col("model") == model_name).take(2)
    if len(matches) != 1:
        raise SettingsError(
            f"expected exactly one row of saved settings for {model_name!r}"
        )
    return SETTINGS_TYPES[model_name].from_json(matches[0]["params"])


def read_settings(spark: SparkSession, folder: str, model_name: str) -> Settings:
    """Read the settings saved to ``folder`` by :func:`write_settings`."""
    path = _settings_path(folder, model_name)
    if not files.exists(spark, path):
        raise SettingsError(f"no saved settings for {model_name!r}: {path}")
    return SETTINGS_TYPES[model_name].from_json(files.read_text(spark, path))


def write_settings(
    spark: SparkSession, folder: str, model_name: str, settings: Settings
) -> None:
    """Save a model's settings as ``<model_name>_best_params.json``."""
    files.write_json(spark, _settings_path(folder, model_name), settings.to_dict())


def save_models(
    spark: SparkSession, folder: str, models: Mapping[str, DemandModel]
) -> None:
    """Save ``glm``, ``trees`` or both as ``<model_name>_model.json``, with their preprocessing.

    A manifest of file sizes and checksums is written last. If the save is interrupted, even between
    two complete files, the folder will not match its manifest and :func:`load_models` rejects it.
    """
    contents = {name: model.to_json().encode() for name, model in models.items()}
    for name, content in contents.items():
        files.write_bytes(spark, _model_path(folder, name), content)
    manifest = {
        name: _build_manifest_entry(content) for name, content in contents.items()
    }
    files.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)


def load_models(spark: SparkSession, folder: str) -> dict[str, DemandModel]:
    """Load the models written to ``folder`` by a single completed :func:`save_models` call."""
    try:
        manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    except (FileNotFoundError, json.JSONDecodeError) as error:
        raise StoredModelError(f"no finished set of models in {folder}") from error

    def load_model(name: str, entry: dict) -> DemandModel:
        if not files.exists(spark, path := _model_path(folder, name)):
            raise StoredModelError(f"stored model not found: {path}")
        text = (
            files.read_text(spark, path)
            if files.total_size_bytes(spark, path) == entry["bytes"]
            else ""
        )
        if _build_manifest_entry(text.encode()) != entry:
            raise StoredModelError(
                f"stored model is half-written or from another save: {path}"
            )
        return MODEL_TYPES[name].from_json(text)

    return {name: load_model(name, entry) for name, entry in manifest.items()}


def _build_manifest_entry(content: bytes) -> dict:
    return {"bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}


def _model_path(folder: str, model_name: str) -> str:
    return f"{folder}/{model_name}_model.json"


def _settings_path(folder: str, model_name: str) -> str:
    return f"{folder}/{model_name}_best_params.json"
