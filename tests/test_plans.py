"""Physical plans: no Python evaluation, pruned scans, bounded broadcasts."""

from __future__ import annotations

import re

from matchform.operators import deliveries as balls
from matchform.operators import form, matches, quality
from matchform.operators.documents import current_documents
from matchform.sources.tables import read_match_docs, read_venues


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark, data_root):
    folder = str(data_root / "sf0.001")
    return read_match_docs(spark, folder), read_venues(spark, folder)


def test_feature_table_runs_in_the_jvm(spark, data_root):
    docs, venues = _inputs(spark, data_root)
    plan = _plan(form.feature_table(matches.base_table(docs, venues)))
    assert "Python" not in plan
    assert "Window" in plan
    # the decay window is partitioned by team and time bucket, never global
    assert "SinglePartition" not in plan


def test_venue_lookup_is_broadcast(spark, data_root):
    docs, venues = _inputs(spark, data_root)
    plan = _plan(matches.base_table(docs, venues))
    assert "BroadcastHashJoin" in plan


def test_delivery_scan_reads_only_needed_columns(spark, data_root):
    docs, _ = _inputs(spark, data_root)
    plan = _plan(balls.over_summary(docs))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scan and all("bad_record" not in line and "match_type" not in line for line in scan)


def test_documents_are_not_dealt_out_before_use(spark, data_root):
    docs, venues = _inputs(spark, data_root)
    for frame in (docs, matches.base_table(docs, venues), balls.over_summary(docs)):
        assert "RoundRobin" not in _plan(frame)


def test_city_counts_shuffle_no_innings(spark, data_root):
    docs, venues = _inputs(spark, data_root)
    plan = _plan(quality.document_cities(docs, venues))
    below = plan[plan.rindex("Exchange hashpartitioning(match_id") :]
    passed_on = re.search(r"Project \[(.*)\]", below)[1]
    assert "malformed" in passed_on and not re.search(r"(^|, )innings#\d+(,|$)", passed_on)


def test_innings_stay_where_they_were_read(spark, data_root):
    docs, _ = _inputs(spark, data_root)
    for frame in (balls.deliveries(docs), current_documents(docs)):
        plan = _plan(frame)
        names = plan.index("BroadcastExchange")  # what stands before reads and passes on the innings
        assert "LeftAnti" in plan and "Exchange" not in plan[:names]
