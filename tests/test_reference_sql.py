"""Every analysis equals its reference SQL, on a regular and an irregular table set."""

import importlib

import pytest

from support import assert_same_rows, scale_dir
from tablewise.plans.sql import available, reference_sql

DOMAINS = [("tablewise.plans.sales", "sales_"), ("tablewise.plans.games", "games_"),
           ("tablewise.plans.loyalty", "loyalty_")]
CASES = [(pkg, prefix, name) for pkg, prefix in DOMAINS for name in available(pkg)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("package,prefix,name", CASES, ids=[c[2] for c in CASES])
def test_analysis_matches_reference_sql(spark, package, prefix, name, folder):
    module = importlib.import_module(package)
    run = getattr(module, prefix + name)
    path = scale_dir(folder)
    assert_same_rows(run(spark, path), path, reference_sql(package, name))
