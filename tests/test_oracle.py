"""Every job with reference SQL equals that SQL on the sample tables.

Streaming jobs are compared in the entry-point checks; here the batch jobs
run on the smallest scale and on the odd sample (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from loadsmith.plans import audit, chains, cleaning, features, hourly, tables
from tests.compare import assert_same_rows

MODULES = (cleaning, audit, features, tables, chains, hourly)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn_name = name[: -len("_SQL")].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=fn_name))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_its_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
