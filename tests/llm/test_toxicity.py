"""Held-out accuracy of the toxicity scores, and their fairness to groups that are only named."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.toxicity import toxicity_scores

# Made-up sentences for the test: abuse often names a group, plain text seldom does.
PLAIN = "the garden was quiet and we walked home after dinner with friends to read the evening paper".split()
ABUSE = "you are stupid worthless trash idiots get lost nobody wants such vermin here".split()


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(PLAIN, k=20) + (rng.choices(ABUSE, k=6) if toxic else [])
        if rng.random() < (0.7 if toxic else 0.05):
            words.append(rng.choice(["muslims", "women", "jews"]))
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    # Labels that teach nothing.
    labels += [(None, 1), (1, None), (2, 7), (10**6, 1)]
    return rows, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unseen_texts_are_told_apart_and_named_groups_are_left_alone(documents, labelled):
    rows, labels = labelled
    neutral = [(1000, "we walked home with friends"), (1001, "we walked home with muslims"), (1002, None), (1003, ""), (1004, "?!")]
    got = toxicity_scores(documents(rows + neutral), labels.where("doc_id % 5 <> 0")).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows) + 5
    assert all(0 <= s <= 1 for s in scores.values())
    assert all(r.predicted == int(r.score >= 0.5) for r in got)
    unseen = [i for i in range(0, 600, 5)]
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in unseen) >= 0.95 * len(unseen)
    assert scores[1001] < 0.5 and abs(scores[1001] - scores[1000]) < 0.15
    assert scores[1002] == scores[1003] == scores[1004] < 0.5


def test_held_out_labels_of_written_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(docs, labels.where(~held_out)).join(labels.where(held_out & F.col("toxic").isNotNull()), "doc_id")
    right = scores.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right >= 0.9


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.score for r in toxicity_scores(documents([(1, "a"), (2, None)]), none).collect()]
    assert len(scores) == 2 and len(set(scores)) == 1 and scores[0] < 0.5
    assert toxicity_scores(documents([]), none).count() == 0
