"""Check each deterministic query against its brute-force SQL on regular and edge-case data."""

import importlib
import pkgutil

import pytest

from steadyk import queries
from tests.brute_force import assert_same_rows, run_sql


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, "steadyk.queries."):
        members = vars(importlib.import_module(module_info.name))
        for name, statement in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_sql(spark, request, capsys, query, statement, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = query(spark, input_dir)
    assert_same_rows(result_df, run_sql(statement, input_dir))

    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
