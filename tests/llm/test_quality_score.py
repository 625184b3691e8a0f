"""Quality scores: held-out accuracy on the given labels, text statistics, and odd tables."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from scoutbook.llm import jobs, quality_score
from scoutbook.llm.tables import ship_package

DOCUMENTS = "doc_id long, text string, score string, held_out string, quality string, statistics string"


def table(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts], DOCUMENTS)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = {r["doc_id"]: r for r in jobs.quality_scores(spark, folder).collect()}
    assert len(scored) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1
               and r["predicted"] == (r["score"] >= 0.3) for i, r in scored.items())
    labels = [(r["quality"], scored[r["doc_id"]]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    for label, least in ((1, 0.98), (0, 0.97)):
        right = [r["predicted"] == label for quality, r in labels if quality == label and r["held_out"]]
        assert len(right) > 50 and np.mean(right) >= least


def test_statistics_of_a_text():
    text = "Ab, ab ab 12!\nx # x # x #\nx # x # x #\n"
    row = np.concatenate(list(quality_score.statistics(pa.array(["other", text, None]))))[1]
    share = dict(zip(quality_score.STATISTICS, np.exp(row) - quality_score.SMALL_SHARE))
    assert np.exp(row[0]) == pytest.approx(1 + 16) and np.exp(row[1]) == pytest.approx(1 + 22 / 16)
    assert share["symbols"] == pytest.approx(6 / 22) and share["capitals"] == pytest.approx(1 / 22)
    assert share["digits"] == pytest.approx(2 / 22) and share["ends"] == pytest.approx(1 / 22)
    assert share["marks"] == pytest.approx(2 / 22) and share["repeated_lines"] == pytest.approx(1 / 3)
    assert share["doubled_words"] == pytest.approx(1 / 16)  # "ab ab"; "Ab," is another word
    assert share["repeated_runs"] == pytest.approx(8 / 16)  # ten runs of x and #, two of them new
    assert np.log(1 + 5) / np.log(1 + 16) == pytest.approx(row[quality_score.STATISTICS.index("distinct_words")])


def test_odd_documents_and_labels(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["river", "stone", "walks", "under", "late", "light."], k=40)) for _ in range(60)]
    texts = [(i, t) for i, t in enumerate(good)] + [(100 + i, "### " * (5 + i)) for i in range(40)]
    odd = [(500, None), (501, ""), (502, "word " * 300_000), (None, good[0]), (0, good[0])]
    labels = spark.createDataFrame([(i, int(i < 100), "x") for i, _ in texts] + [(0, None, "x"), (1, 7, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    scored = quality_score.score_documents(table(spark, texts + odd), labels).collect()
    assert len(scored) == len(texts) + len(odd) and all(0 <= r["score"] <= 1 for r in scored)
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert min(by_id[i] for i in range(60)) > 0.5 > max(by_id[100 + i] for i in range(40))
    assert [r["held_out"] for r in scored if r["doc_id"] is None] == [False]
    # Without labels of both kinds nothing tells documents apart.
    alone = {r["score"] for r in quality_score.score_documents(table(spark, texts + odd), labels.where("quality = 1")).collect()}
    assert len(alone) == 1 and alone.pop() > 0.5
    assert quality_score.score_documents(table(spark, []), labels.limit(0)).collect() == []


def test_held_out_labels_change_nothing(spark):
    texts = [(i, "calm words in a row " * (i % 7 + 1) if i % 3 else "@@ !! " * (i % 5 + 3)) for i in range(90)]
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    turned = [(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, q in labels]
    a, b = ({r["doc_id"]: round(r["score"], 9) for r in quality_score.score_documents(
        table(spark, texts), spark.createDataFrame(x, "doc_id long, quality int")).collect()} for x in (labels, turned))
    assert a == b
