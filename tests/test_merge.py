"""Merging event batches: a stopped or repeated merge counts nothing twice."""

import pytest
from pyspark.sql import functions as F

from escalade.operators.upsert import STATE, CoreFeatureMerger
from escalade.plans.common import Tables
from escalade.plans.features import build_core_features
from escalade.sources.warehouse import Warehouse


class StoppingWarehouse(Warehouse):
    """Fails once when the state is about to be written."""

    stop = False

    def replace(self, name, df, sort_by=None):
        if self.stop and name == STATE:
            self.stop = False
            raise InterruptedError
        return super().replace(name, df, sort_by)


def test_merge_after_a_stop_between_its_writes(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    t = Tables(spark, source)
    events = t.ticket_events.where("event_id is not null")
    middle = events.agg(F.percentile_approx("event_id", 0.5)).first()[0]
    wh = StoppingWarehouse(spark, (tmp_path / "warehouse").as_uri())
    merger = CoreFeatureMerger(wh, t.tickets, t.customers, t.agents)
    merger.initial(events.where(F.col("event_id") <= middle))
    batch = events.where(F.col("event_id") > middle)
    wh.stop = True
    with pytest.raises(InterruptedError):
        merger.merge(batch)
    expected = sorted(build_core_features(spark, source).collect(), key=str)
    for _ in range(2):
        merged = merger.merge(batch)
        assert sorted(merged.select(*expected[0].asDict()).collect(), key=str) == expected
