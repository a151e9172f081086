"""Held-out accuracy of the two classifiers on made-up texts."""

import random

from hierloom.llm import passage_quality, subword_toxicity

WORDS = ["river", "stone", "garden", "window", "paper", "light", "winter", "market", "silver", "morning"]


def texts(seed, count, change):
    """Every second text is changed; the first rows are odd ones."""
    rng = random.Random(seed)
    made = [[rng.choice(WORDS) for _ in range(rng.randint(20, 400))] for _ in range(count)]
    return [(k, " ".join(change(rng, words) if k % 2 else words), k % 2) for k, words in enumerate(made)]


def accuracy(spark, module, change, later_change):
    rows = texts(1, 300, change)
    docs = spark.createDataFrame([(k, text, "x") for k, text, _ in rows] + [(-1, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows] + [(None, 1), (-1, None)], "doc_id long, label int")
    model = module.fit(docs, labels, label_col="label", per_class=120)
    later = texts(2, 200, later_change)
    found = dict(module.score(spark.createDataFrame([(k, text) for k, text, _ in later] + [(-1, None), (-2, "")], "doc_id long, text string"), model).collect())
    assert found[-1] == found[-2] and all(0 <= s <= 1 for s in found.values())
    return sum((found[k] >= 0.5) == label for k, _, label in later) / len(later)


def with_insult(*insults):
    return lambda rng, words: [rng.choice(insults) if rng.random() < 0.1 else w for w in words[:-1]] + [insults[0]]


def test_misspelt_insults_are_found(spark):
    """The later texts hold only spellings that training never saw."""
    assert accuracy(spark, subword_toxicity, with_insult("blockhead", "dunderhead"), with_insult("blockheadd", "dunnderhead")) > 0.95


def test_one_bad_passage_can_decide(spark):
    """In each low-quality text one stretch is shouted; the label marks the text alone."""
    def shout(rng, words):
        start = rng.randrange(len(words))
        return [w.upper() + "!!" if start <= k < start + 60 else w for k, w in enumerate(words + words[:60])]
    assert accuracy(spark, passage_quality, shout, shout) > 0.95


def test_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "another")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module in (subword_toxicity, passage_quality):
        assert module.score(docs, module.fit(docs, labels)).count() == 2
