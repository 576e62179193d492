"""Every job agrees with its reference SQL on the dirty ``odd`` tables and at sf0.001."""

from pathlib import Path

import pytest

from compare import diff, duck
from marketlens import plans
from marketlens.__main__ import JOBS
from marketlens.sql import load_sql

# Every job with a statement of its own; that of the return model states only which bars it predicts.
NAMES = sorted(p.stem for p in Path(plans.__file__).parent.glob("*.sql") if not p.stem.startswith("opening_") and p.stem != "forward_return_model")

# The model computes in single precision.
TOLERANCE = {"sentiment_model_scores": 1e-5}
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(f"{data_root}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    data_dir = f"{data_root}/{folder}"
    problems = diff(JOBS[name](spark, data_dir), connections[folder], load_sql(plans, name), rel=TOLERANCE.get(name, 1e-7))
    assert not problems, "\n".join(problems)
