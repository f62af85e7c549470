"""Every report computes all its columns over odd rows, with the schema it has on regular ones."""

from __future__ import annotations

import inspect
import os

import pytest

from touchledger import entrypoints as E


def _reports():
    out = []
    for name, fn in inspect.getmembers(E, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != E.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            out.append(name)
    return sorted(out)


REPORTS = _reports()


def test_reports_are_found():
    assert len(REPORTS) > 50


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    small = os.path.join(data_root, "sf0.001")
    fn = getattr(E, name)
    df = fn(spark, odd)
    assert len(set(df.columns)) == len(df.columns)
    df.write.format("noop").mode("overwrite").save()
    assert fn(spark, small).schema == df.schema
