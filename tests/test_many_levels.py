"""Tests for high-cardinality categorical features. The holiday labels are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from pedalcast.models import learner
from pedalcast.operators.splits import assign_folds
from pedalcast.plans import preparation
from pedalcast.schema import COUNT_COLUMN
from tests import brute_force
from tests.brute_force import counts, design, deviance

N_SPELLINGS = 2_000


@pytest.fixture(scope="module")
def wide_dir(awkward_dir, tmp_path_factory):
    """Write a dataset with six copies of system 1 and return its directory.

    About half of that system's rows get a unique holiday label. Two common labels affect demand.
    """
    output_dir = tmp_path_factory.mktemp("wide")
    history = pd.read_parquet(f"{awkward_dir}/hourly_demand.parquet")
    replicated = pd.concat([history[history.system_id == 1]] * 6, ignore_index=True)
    replicated["obs_id"] = 10_000 + replicated.index
    rng = np.random.default_rng(0)
    common_labels = rng.choice(
        ["Fair", "Strike", "Plain", "Plain", None], len(replicated)
    )
    is_rare = rng.random(len(replicated)) < 0.55
    replicated["holiday"] = np.where(
        is_rare, "Day " + replicated.index.astype(str), common_labels
    )
    demand_multiplier = (
        replicated.holiday.map({"Fair": 5, "Strike": 0}).fillna(1).astype(int)
    )
    replicated[COUNT_COLUMN] *= demand_multiplier
    other_systems = history[history.system_id != 1]
    pd.concat([replicated, other_systems]).to_parquet(
        output_dir / "hourly_demand.parquet", index=False
    )
    (output_dir / "saved_params.parquet").symlink_to(
        f"{awkward_dir}/saved_params.parquet"
    )
    assert brute_force.samples(str(output_dir))[0].holiday.nunique() > N_SPELLINGS
    return str(output_dir)


@pytest.mark.parametrize(
    "query", [preparation.glm_design_matrix, preparation.tree_design_matrix]
)
def test_design_matrix_holiday_term_matches_one_hot_encoding(spark, wide_dir, query):
    train, holdout = brute_force.samples(wide_dir)
    rows = pd.concat([train, holdout])
    indicators = design(train, rows).filter(like="holiday_")
    expected = indicators.idxmax(axis=1).where(indicators.any(axis=1), None)
    actual = query(spark, wide_dir).select("obs_id", "holiday_term").collect()
    assert dict(actual) == dict(zip(rows.obs_id, expected))
