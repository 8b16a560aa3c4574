import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmspark.llm.jobs import quality_scores, toxicity_scores
from cdmspark.llm.quality import fit_quality, fit_trees, quality_score
from cdmspark.llm.toxicity import fit_toxicity, label_model, toxicity_score

from ..conftest import MEDIUM
from .helpers import ODD_TEXTS, documents, random_texts


@pytest.mark.parametrize("job, label, least", [(toxicity_scores, "toxic", 0.6),
                                               (quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    rows = (job(spark, MEDIUM).join(spark.read.parquet(f"{MEDIUM}/labels.parquet"), "doc_id")
            .where("held_out").select("predicted", label).collect())
    caught = [p for p, y in rows if y == 1]
    clean = [p for p, y in rows if y == 0]
    assert sum(caught) >= least * len(caught)
    assert sum(clean) <= 0.25 * len(clean)


def labelled(spark):
    """Made-up texts in which one invented insult or much shouting decides the label."""
    r, texts, labels = random.Random(2), random_texts(300, words=80, vocabulary=300), []
    for i in range(300):
        bad = r.random() < 0.4
        if bad:
            texts[i] = f"{texts[i].upper()} zorgl{r.choice('abcdef')}k !!! ### {texts[i]} !!!"
        labels.append((i, int(bad), int(not bad)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, toxicity_score, "toxic"),
                                               (fit_quality, quality_score, "quality")])
def test_learns_from_labels_and_scores_odd_rows(spark, fit, score, label):
    docs, labels = labelled(spark)
    model = fit(docs, labels)
    rows = docs.join(labels, "doc_id").select(score(model, F.col("text")).alias("s"), label).collect()
    assert np.mean([(s >= 0.3) == y for s, y in rows]) > 0.97
    odd = documents(spark, ODD_TEXTS).select(score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= x.s <= 1 for x in odd) and odd[0] == odd[1]
    for empty in (labels.limit(0), labels.withColumn(label, F.lit(None))):
        model = fit(docs, empty)
        assert docs.select(score(model, F.col("text")).alias("s")).where("s is null").isEmpty()


def test_trees_fit_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (2000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert np.mean((fit_trees(x, y).predict(x) > 0.5) == y) > 0.95


def test_label_model_outvotes_wrong_priors():
    r = np.random.default_rng(1)
    truth = r.random(3000) < 0.3
    votes = np.stack([r.random(3000) < np.where(truth, 0.7, 0.05) for _ in range(8)], axis=1) * 1.0
    prior = np.where(truth ^ (r.random(3000) < 0.2), 0.8, 0.1)
    assert np.mean((label_model(votes, prior) > 0.5) == truth) > 0.97
