"""Plan shapes that keep the jobs scalable: pushed filters and pruned reads,
map-side aggregation, broadcast of the small tag table, and a partial
per-group limit before the shuffle of the per-file top-k."""

from __future__ import annotations

import re

from tabletext.plans import cell_jobs, pair_jobs, text_jobs


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_word_count_combines_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(text_jobs.word_count(spark, sf001), capsys)
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("HashAggregate") >= 2
    assert "partial_count" in plan


def test_tag_join_is_broadcast(spark, sf001, capsys):
    plan = _plan(pair_jobs.pair_join_inner(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cell_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(cell_jobs.cells_student_read(spark, sf001), capsys)
    assert re.search(r"PushedFilters: \[.*EqualTo\(table_name,student\).*EqualTo\(family,info\)", plan)


def test_top_words_limits_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(text_jobs.top_words_per_file(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    first_limit = tree.rfind("WindowGroupLimit")
    last_exchange = tree.find("Exchange")
    assert first_limit > last_exchange > 0
