"""Counting jobs leave their text files in the folder that the caller names."""

import pytest

from revgraph.plans import revision_queries as RQ
from revgraph.plans import text_queries as TQ
from revgraph.plans.state_queries import rank_resume

JOBS = [
    (TQ.word_count, "page_lines", "word", "n"),
    (RQ.revision_count, "rev_records", "title", "n_revisions"),
    (RQ.outlink_count, "rev_records", "title", "n_links"),
]


@pytest.mark.parametrize("job,table,key,value", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_pairs_in_named_folder(spark, odd_dir, tmp_path, job, table, key, value):
    out = str(tmp_path / "out")
    result = job(spark.read.parquet(f"{odd_dir}/{table}.parquet"), out)
    lines = [r.value for r in spark.read.text(f"{out}/pairs", lineSep="\n").collect()]
    assert lines
    assert sorted(lines) == sorted(f"({k},{n})" for k, n in result.select(key, value).collect())


def test_resumed_runs_take_one_file_for_each_step(spark, tmp_path):
    lines = [(f"r{run:02}", 0, f"t{i}\t1.0 [t{i + 1}]") for run in range(12) for i in range(20)]
    rank_resume(spark.createDataFrame(lines, "run_id string, iteration int, line string"), str(tmp_path), target=2)
    files = list(tmp_path.glob("state/run_id=*/iteration=*/*.parquet"))
    assert len(files) == len({f.parent for f in files}) == 12 * 2
