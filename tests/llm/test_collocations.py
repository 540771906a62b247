"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from tablewise.llm import collocations
from tablewise.llm.queries import phrase_collocations


def brute_force(rows, least, longest, most=2000):
    """The rule written down plainly, for rows of (lang, text)."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        def inside(other):
            return any(other[i:i + len(words)] == words for i in range(len(other) - len(words) + 1))

        if any(where == lang and len(other) > len(words) and inside(other) and 100 * b >= 80 * a
               for (where, other), b in frequent.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out, ranks = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.add((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def texts(seed):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "the", "a", "é", "Ünder", "x-1", "中", "of"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ","]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(words) + rng.choice(ends) if rng.random() < 0.7 else "new york city hall " for _ in range(80)))
        for _ in range(40)]
    return rows + [("en", None), ("en", ""), ("fr", "one"), ("en", " .\n. "), ("en", "ha " * 500), rows[0]]


@pytest.mark.parametrize("seed,block,sent", [(1, 1, 0), (1, 1, 10**6), (2, 4000, 0), (2, 4000, 10**6), (3, 1 << 20, 20)])
def test_phrases_equal_a_plain_count(spark, scratch_dir, monkeypatch, seed, block, sent):
    monkeypatch.setattr(collocations, "BYTES_PER_BLOCK", block)
    monkeypatch.setattr(collocations, "MOST_SENT", sent)
    rows = texts(seed)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {tuple(row) for row in collocations.mine(docs, scratch_dir + "/p", least=12, most=40).collect()}
    assert got == brute_force(rows, 12, 4, most=40)
    assert len(got) > 60


def test_texts_without_frequent_phrases(spark, scratch_dir):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert collocations.mine(docs, scratch_dir + "/a").count() == 0
    assert collocations.mine(docs.limit(0), scratch_dir + "/b").count() == 0


def test_phrases_of_a_table(spark, scratch_dir):
    rows = [("en", "Once upon a time") for _ in range(30)]
    spark.createDataFrame(rows, "lang string, text string").write.parquet(scratch_dir + "/documents.parquet")
    assert [tuple(row) for row in phrase_collocations(spark, scratch_dir).collect()] == [
        ("en", 1, "once upon a time", 30, 30, 30, 120, 1_000_000)]
