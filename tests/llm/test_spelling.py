"""Spelling variants against a comparison of all words, on words made up for the test."""

import random

from hierloom.llm.spelling import group_variants, near_words, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def every_pair(counts):
    forms = {}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = form, n, len(near), words[form] if form else None
    found = set()
    for word, (form, n, near, form_n) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        found.add((word, form, root, n, near, form_n))
    return found


def test_groups_what_a_full_comparison_groups(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcéñz") for _ in range(rng.randint(5, 9)))
        for step in range(12):
            counts[word] = rng.randint(1, 4) * 3 ** rng.randint(0, 3)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1):]
    counts |= {"steady" + "y" * k: 3 * 2 ** k for k in range(12)}  # a chain of forms
    counts |= {"q" * 3000: 9, "q" * 2999 + "r": 20, "aaaa": 50, "aaaab": 2}
    rows = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n int")
    found = group_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == every_pair(counts)


def test_counts_latin_runs_of_whole_texts(spark):
    docs = spark.createDataFrame([("Über den Ärger, Über×1", 1), ("ärger-\u212aelvin Kelvin kelvin", 2), ("", 3), (None, 4)], "text string, word int")
    assert dict(word_counts(docs).collect()) == {"Über": 1, "den": 1, "Ärger": 1, "Über×": 1, "ärger": 1, "kelvin": 2, "elvin": 1}
    assert group_variants(word_counts(docs.limit(0))).collect() == []


def test_no_vocabulary_passes_through_the_driver(spark):
    rows = spark.createDataFrame([("garden", 9), ("gardan", 3)], "word string, n long")
    for found in (near_words(rows), group_variants(rows)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
