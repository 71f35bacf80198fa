"""A larger corpus is counted and sorted by more tasks, not by larger ones."""

from __future__ import annotations

import pytest

from termindex.plans import jobs


@pytest.fixture
def corpus(spark, scratch, monkeypatch):
    """A stored corpus in a folder whose name needs escaping, 40 times as large as one task takes."""
    path = f"{scratch}/my corpus%20"
    spark.range(2000).selectExpr("cast(id % 500 as string) doc", "concat('か', id, ' き ', id * id) text").coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    monkeypatch.setattr(jobs, "TASK_BYTES", jobs.storage.input_bytes(stored) // 40)
    return stored


def test_documents_are_spread_by_size(corpus):
    spread = jobs.spread(corpus)
    assert spread.rdd.getNumPartitions() >= 40
    assert sorted(spread.collect()) == sorted(corpus.collect())


@pytest.mark.parametrize(("job", "step"), [(jobs.report_job, "write_report"), (jobs.index_records_job, "write_index")])
def test_records_are_sorted_in_tasks_by_size(spark, corpus, scratch, monkeypatch, job, step):
    setting, write, seen = "spark.sql.shuffle.partitions", getattr(jobs, step), []

    def watched(tf, output):
        seen.append(int(spark.conf.get(setting)))
        write(tf, output)

    before = spark.conf.get(setting)
    monkeypatch.setattr(jobs, step, watched)
    job(corpus, f"{scratch}/out")
    assert seen[0] >= 40 and spark.conf.get(setting) == before


def test_small_partitions_are_joined_only_up_to_the_size_of_a_task(spark, corpus):
    # Else partitions of so small a corpus would always be joined.
    with jobs.storage.settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}), jobs.sized_tasks(corpus):
        counts = jobs.corpus_term_frequency(corpus)
        assert counts.rdd.getNumPartitions() >= 20
