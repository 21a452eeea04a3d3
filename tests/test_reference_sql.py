"""Every query with a reference SQL file returns what its SQL states, at sf0.01 and on the odd tables."""

import pytest

from corpusmill.plans import export as ex
from corpusmill.plans import ingest as ig
from corpusmill.plans import reference_sql
from corpusmill.plans import snapshots as sn

from compare import assert_same, duck
from compare import data_dir

SQL = reference_sql()


def query(name):
    return getattr(ig, name, None) or getattr(ex, name, None) or getattr(sn, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = query(name)(spark, tables)
    assert_same(got, duck(tables, SQL[name]))
