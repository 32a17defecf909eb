"""Plan shape: no Python in the hot path, no cartesian products, bounded PageRank plans."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revgraph.operators import pagerank as PR
from revgraph.operators import revisions as RV
from revgraph.plans import revision_queries as RQ
from revgraph.plans import text_queries as TQ


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [RQ.latest_revisions, TQ.word_counts]
)
def test_no_python_or_cartesian(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(RQ.latest_revisions(spark, sf001))
    assert "ReadSchema: struct<dump_file:string,byte_offset:bigint,record:string>" in plan


def test_pagerank_steps_add_two_joins_each(spark, sf001):
    state = PR.initial_state(RQ.latest_revisions(spark, sf001))
    edges, vertices = PR.weighted_edges(state).persist(), PR.vertex_table(state).persist()
    ranks = PR._with_pieces(state, PR.CHUNK_LINKS).persist()

    def joins(steps):
        df = ranks
        for _ in range(steps):
            df = PR.pagerank_step(df, edges, vertices)
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    first = joins(1)
    assert joins(5) - first == 4 * (joins(2) - first) <= 8


def test_valid_record_text_and_links_are_not_shuffled(spark, sf001):
    for query in (RQ.record_instants, RQ.revisions):
        exchanges = [x for x in plan_text(query(spark, sf001)).splitlines() if "Exchange hashpartitioning" in x]
        assert exchanges and not any("record#" in x for x in exchanges)
        assert query is RQ.revisions or not any("links#" in x for x in exchanges)


def test_parse_fails_on_malformed_when_asked(spark):
    rows = [("f", 0, "REVISION 1 x T 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B")]
    raw = spark.createDataFrame(rows, "dump_file string, byte_offset bigint, record string")
    assert RV.parse_revisions(raw, "drop").count() == 0
    with pytest.raises(PySparkException):
        RV.parse_revisions(raw, "fail").collect()
    assert RV.parse_revisions(raw.where(F.lit(False)), "fail").count() == 0
