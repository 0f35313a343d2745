"""Benchmark passages in training texts against a plain search, on texts made up for these tests."""

import random
import re

import numpy as np
import pytest

from rulefold.llm import benchmark_passages as bp

LAYOUT = "doc_id long, text string, found string, row int, items string"


def plain_words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_search(text, items):
    """(words, covered words, longest match, items) by comparing every place with every place."""
    words, covered, longest, found = plain_words(text), set(), 0, set()
    for name, item in items:
        item = plain_words(item)
        for i in range(len(words)):
            for j in range(len(item)):
                n = 0
                while i + n < len(words) and j + n < len(item) and words[i + n] == item[j + n]:
                    n += 1
                if n >= min(10, len(item)):
                    covered |= set(range(i, i + n))
                    longest = max(longest, n)
                    found |= {name} - {None}
    return len(words), covered, longest, sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(11)
    draw = lambda n: " ".join(rng.choice("ab c d ef é 7 你好".split()) for _ in range(n))  # few words, so many part matches
    items = [("1", draw(30)), ("2", draw(14)), ("10", "Only Four words, HERE"), (None, draw(12)), ("1", draw(11)),
             ("3", None), ("4", ""), ("5", "?! -"), ("6", "word"), ("7", "a " * 25)]
    texts = [draw(80) for _ in range(25)] + [None, "", " .,; ", "word", "only four", "ONLY-four words; here", "a " * 60]
    texts += [draw(20) + " " + items[0][1].upper().replace(" ", "\n") + " " + draw(5), items[1][1], items[1][1],
              items[0][1][:30] + "x" + items[0][1][30:], items[3][1] + " " + items[2][1], draw(3000)]
    return items, texts


def rows(spark, case):
    items, texts = case
    docs = [(i, t, "x", 1, None) for i, t in enumerate(texts)] + [(None, items[1][1], None, None, None), (0, texts[0], "", 1, "")]
    return (spark.createDataFrame(docs, LAYOUT).repartition(3),
            spark.createDataFrame(items, "item_id string, text string"))


@pytest.mark.parametrize("block", [bp.BLOCK, 60])
def test_passages_equal_a_plain_search(spark, case, monkeypatch, block):
    monkeypatch.setattr(bp, "BLOCK", block)  # the small one searches the items in several blocks
    docs, benchmark = rows(spark, case)
    got = bp.find_passages(docs, benchmark).collect()
    assert len(got) == docs.count()
    for r in got:
        text = case[1][r["doc_id"]] if r["doc_id"] is not None else case[0][1][1]
        covered = {i for start, end in zip(r["starts"], r["ends"]) for i in range(start, end)}
        assert (r["n_words"], covered, r["longest"], r["items"]) == plain_search(text, case[0])


def test_clean_documents_stay_with_all_columns(spark, case):
    docs, benchmark = rows(spark, case)
    kept = bp.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    clean = [r for r in docs.collect() if not plain_search(r["text"], case[0])[2]]
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, clean))


def test_empty_tables(spark, case):
    docs, benchmark = rows(spark, case)
    assert bp.find_passages(docs.limit(0), benchmark).count() == 0
    found = bp.find_passages(docs, benchmark.limit(0)).collect()
    assert {r["longest"] for r in found} == {0} and max(r["n_words"] for r in found) == 3000


def test_suffixes_are_sorted_by_as_many_words_as_asked_for():
    rng = np.random.default_rng(1)
    words = np.concatenate([rng.integers(0, 3, 300), np.tile([1, 2], 40), np.zeros(2 * 90 + 62, np.int64)])
    order = bp.suffix_array(words, known=1 << 20, depth=90)
    found = [words[i:i + 90].tolist() for i in order]
    found = [f[:f.index(0)] if 0 in f else f for f in found]  # nothing matches beyond an unknown word
    assert found == sorted(found) and sorted(order) == np.flatnonzero(words).tolist()
