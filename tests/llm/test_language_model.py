"""The backoff model against a direct computation with dictionaries, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import language_model


def direct_model(texts):
    """Probability of a word after another, straight from the definition."""
    pairs, single = Counter(), Counter()
    for tokens in texts:
        single.update(tokens)
        pairs.update(zip([None, *tokens[:-1]], tokens))
    frequencies = lambda counts: np.array([sum(c == r for c in counts.values()) for r in range(1, 7)])
    kept_one, kept_two = language_model.good_turing(frequencies(single)), language_model.good_turing(frequencies(pairs))
    keep = lambda c, kept: c * (kept[c - 1] if c <= 5 else 1)
    total = sum(single.values())
    freed = total - sum(keep(c, kept_one) for c in single.values())
    alone = lambda w: (keep(single[w], kept_one) if single[w] else freed) / total
    after = defaultdict(dict)
    for (u, w), c in pairs.items():
        after[u][w] = c

    def chance(u, w):
        seen = after.get(u)
        if not seen:
            return alone(w)
        size = sum(seen.values())
        spare = size - sum(keep(c, kept_two) for c in seen.values())
        size += spare < 1e-9
        if w in seen:
            return keep(seen[w], kept_two) / size
        left = 1 - sum(keep(c, kept_two) for c in seen.values()) / size
        return left * alone(w) / (1 - sum(map(alone, seen)))

    return chance, single, after


@pytest.mark.parametrize("part_entries,split_above", [(1_500_000, None), (40, 8)])
def test_scores(spark, monkeypatch, part_entries, split_above):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    draw = random.Random(6)
    vocabulary = [f"Wort{int(draw.paretovariate(0.6))}" for _ in range(400)]
    texts = {k: " ".join(draw.choices(vocabulary, k=draw.randint(0, 40))) for k in range(200)}
    texts |= {200: None, 201: " \n", 202: texts[3], 203: texts[3], 204: "neu " * 3000}
    texts |= {k: "oft gesagt" for k in range(205, 230)}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, words string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1, part_entries, split_above).collect()}
    tokens = {k: [*(t or "").lower().split(), "<end>"] for k, t in texts.items()}
    chance, single, after = direct_model([own for k, own in tokens.items() if k % 5 != 1])
    total = sum(single.values())
    assert got.keys() == texts.keys()
    for k, own in tokens.items():
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in own)
        score = sum(math.log10(chance(u, w)) for u, w in zip([None, *own], own))
        r = got[k]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (k % 5 != 1, len(own), sum(single[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
    for u in [None, "oft", "unknown", *list(after)[:30]]:
        assert sum(chance(u, w) for w in [*single, "unknown"]) == pytest.approx(1, abs=1e-12)


def test_discounts():
    natural = language_model.good_turing(np.array([1000, 333, 167, 100, 67, 48]))
    assert (natural > 0).all() and (natural < 1).all() and (np.diff(natural) > 0).all()
    assert natural[0] == pytest.approx((2 * 333 / 1000 - 6 * 48 / 1000) / (1 - 6 * 48 / 1000))
    for odd in ([0] * 6, [5, 0, 0, 0, 0, 0], [10, 900, 3, 1, 70, 1]):
        kept = language_model.good_turing(np.array(odd))
        assert (kept > 0).all() and (kept < 1).all()


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = language_model.score_texts(docs, F.lit(False)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert language_model.score_texts(docs.filter("doc_id > 2"), F.lit(True)).count() == 0
