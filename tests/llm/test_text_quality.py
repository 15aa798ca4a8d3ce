"""Quality of made-up texts: slopes by small changes, held-out accuracy, odd rows."""

import random
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import texts
from marketlab.llm.text_quality import STEP, Network, _gradient, _padded, fit_network, learn, quality

SCHEMA = "doc_id long, text string, quality int, score string"


def made_up(n):
    """Made-up prose, some of it with junk signs in one place."""
    random.seed(5)
    rows = []
    for i in range(n):
        words = ["".join(random.choices("aeilnorstü", k=random.choice([2, 5, 8]))) for _ in range(random.choice([3, 60, 700]))]
        good = int(random.random() < 0.7)
        if not good:
            at = random.randrange(len(words))
            words[at:at + 20] = [w + "%%#" for w in words[at:at + 20]]
        rows.append((i, " ".join(words), good, "clash"))
    return rows


def padded(column):
    (_, data, offsets), = texts(pa.array(column))
    return _padded(data, offsets)


def test_slopes_match_small_changes():
    data, first = padded(["abc" * 200, "x%% y" * 9, "", None])
    good, net = np.array([1, 0, 1, 0]), Network.start(3)
    for f in fields(net):
        setattr(net, f.name, getattr(net, f.name).astype("f8"))
    loss = lambda: -np.log(np.abs(1 - good - net.scores(data, first))).mean()
    slopes = _gradient(net, data, first, good)
    for f in fields(net):
        weights, slope = getattr(net, f.name), getattr(slopes, f.name)
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = weights[at].copy(), 1e-5
        weights[at] = before + step
        more = loss()
        weights[at] = before - step
        assert np.isclose((more - loss()) / (2 * step), slope[at], rtol=1e-2, atol=1e-6)
        weights[at] = before


def test_texts_do_not_touch_each_other():
    column = ["a" * (3 * STEP), "b %%", None, "ü" * STEP, "c" * 50000]
    net = Network.start(1)
    alone = [net.scores(*padded([text]))[0] for text in column]
    assert np.allclose(net.scores(*padded(column)), alone, atol=1e-5)


def test_held_out_documents(spark):
    table = spark.createDataFrame(made_up(900), SCHEMA)
    net = learn(table, table.where("doc_id < 700"))
    found = table.where("doc_id >= 700").select("quality", quality(F.col("text"), net).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in found) >= 0.95 * len(found)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, 1, None), (2, "", None, None), (3, "漢", 0, None), (3, "漢", 0, None), (4, "word " * 30000, 0, None)], SCHEMA)
    for net in (None, learn(odd, odd), learn(odd, odd.where("false")), fit_network(pa.array(["a", None]), np.array([1, 1]))):
        scores = [r.s for r in odd.select(quality(F.col("text"), net).alias("s")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert odd.where("false").select(quality(F.col("text"), None).alias("s")).isEmpty()
