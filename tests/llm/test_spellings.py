"""Spelling variants against comparing all words. The misspellings are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from loomkit.llm.spellings import count_words, group_spellings, signatures


def one_letter_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [x for x in counts if one_letter_apart(word, x)]
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def varied(rng: random.Random, word: str) -> str:
    i, letter = rng.randrange(len(word)), rng.choice("abñé")
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :], word[::-1]])


def test_forms_match_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeñéß") for _ in range(rng.choice([6, 7, 9, 30]))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab"]
    for _ in range(3):
        words += [varied(rng, rng.choice(words)) for _ in range(120)]
    counts = {word: rng.choice([5, 6, 30, 40, 200, 1000, 5000]) for word in words}
    rows = [(word, n, 1) for word, n in counts.items()] + [(None, 7, 1), ("nothing", None, 1)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n long, form int").repartition(3)).collect()
    assert len(found) == len(counts) and {tuple(x) for x in found} == brute_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße STRASSE naïveté×÷ NAÏVETÉ", "letter,Letter_letter-LETTER letter9", "ŁETTERS letters", "short", "É" * 6 + "\n" + "é" * 6, "letter " * 3000]
    counts: Counter = Counter()
    for text in texts:
        lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
        counts.update(word for word in lowered if len(word) >= 6)
    df = spark.createDataFrame([(t, 3) for t in texts], "text string, n int")
    assert {tuple(x) for x in count_words(df, occurrences=1).collect()} == set(counts.items())
    assert [tuple(x) for x in count_words(df).collect()] == [("letter", 3005)]


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(9)
    for _ in range(2000):
        word = "".join(rng.choice("abcdefgéñ") for _ in range(rng.randrange(2, 12)))
        other = varied(rng, word)
        assert set(signatures(word)) & set(signatures(other))


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
