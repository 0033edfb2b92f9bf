"""The joins of the candidate splits see how many candidates there are."""

from __future__ import annotations

from shoprec.operators import candidates
from shoprec.plans import training
from tests.conftest import data_root


def test_positional_split_knows_the_size_of_its_tables(spark, monkeypatch):
    given = []
    monkeypatch.setattr(candidates, "positional_split", lambda labels, ranks: given.extend([labels, ranks]))
    training.positional_split(spark, data_root("sf0.01"))
    # An estimate far below the real size would let Spark broadcast a table of any size.
    for table in given:
        assert table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 4 * table.count()
