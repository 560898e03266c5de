"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random

from storeprep.llm import spelling


def distance_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def brute_force(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {w: [x for x in counts if distance_one(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: f for w, f in best.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_all_near_words_are_found(spark):
    rng = random.Random(2)
    counts = {}
    for _ in range(120):  # dense families, so that short grams are frequent
        word = "".join(rng.choice(["an", "en", "er", "ß", "é"]) for _ in range(rng.randint(3, 6)))
        for _ in range(6):
            counts[word] = rng.choice([5, 5, 6, 30, 200, 1100])
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "n" + word[at:], word[:at] + "e" + word[at + 1 :]]) or "n"
    want = brute_force(counts)
    assert any(f is not None and r != f for f, r, *_ in want.values())
    for longest in (1, 4, spelling.LIST):
        rows = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), longest_list=longest).collect()
        assert {r.word: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 --", "Straße STRAßE Äpfel äpfel", "straße," * 4 + "x" * 70_000, "straße", "straße"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    found = {r.word: r.n for r in spelling.count_words(docs, least_count=1).collect()}
    assert found == {"straße": 8, "x" * 70_000: 1}  # words of five letters are too short
    assert spelling.group_spellings(spelling.count_words(docs.where("text IS NULL"))).count() == 0
