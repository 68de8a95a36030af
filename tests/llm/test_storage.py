"""What the corpus operators leave on disk; all texts are made up."""

from __future__ import annotations

import time
from pathlib import Path

from innsight.llm import line_dedup
from innsight.llm.storage import CLEANUP, in_steps, saved
from innsight.session import work_folder


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}


def size(folder):
    return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())


def test_shuffle_files_go_with_their_step(spark):
    @in_steps
    def job(docs):
        return saved(docs.groupBy("id").count())

    setting, before = spark.conf.get(CLEANUP, "false"), shuffle_files(spark)
    result = job(spark.range(1000))
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(CLEANUP, "false") == setting
    assert result.count() == result.count() == 1000


def test_line_removal_leaves_less_than_the_text(spark):
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(3000))) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    before = size(work_folder(spark))
    assert line_dedup.remove_repeated_lines(docs).count() == 60
    assert size(work_folder(spark)) - before < 100_000
