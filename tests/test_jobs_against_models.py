"""Compare jobs that cannot be expressed in SQL against sequential reference models run on the same tables."""

import pkgutil
from importlib import import_module

import pytest

from realmlake.registry import get_all_jobs
from tests import models
from tests.models.data import load
from tests.support import assert_rows

JOBS = get_all_jobs()
MODELS = {
    name: model
    for module in pkgutil.iter_modules(models.__path__)
    for name, model in vars(import_module(f"{models.__name__}.{module.name}")).items()
    if name in JOBS
}


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_reference_model(spark, tables, sample_tables, name):
    expected = list(MODELS[name](load(tables)))
    assert expected or tables != sample_tables
    assert_rows(JOBS[name](spark, tables), expected)
