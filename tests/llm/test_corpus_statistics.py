"""Source divergence, language-model scores and periodic runs against plain Python on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute import SPACE, lower
from tickledger.llm import divergence, language_model, runs
from tickledger.llm.elias_fano import EliasFano

EMPTY = "doc_id long, text string, lang string, source string, score string"


def made_up_docs():
    """Odd texts, repeated rows, null ids and sources, and one source with most of the rows."""
    pick = random.Random(3)
    words = ["The", "the", "cat", "Été", "été", "sat", "on", "a1b", "x", "—", "mat.", "mat"]
    texts = [None, "", " \n", "one", *(" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(80)), "na " * 3000]
    rows = [(i, t, pick.choice(["en", "en", "fr", None]), pick.choice(["a", "a", "a", "b", "c", None, "é"]), "old") for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], (None, "the cat", "xx", "alone", "old"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), EMPTY).repartition(3)


def audited(rows, min_documents):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        others = sorted(s for one, s in groups if one == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own, usual = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in others), Counter()))
        far = [(s, sum(abs(own[t] - shares(counts[lang, s])[t]) for t in kept)) for s in others if s != source]
        liked = [(t, own[t] - usual[t]) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, items, top in (("pair", far, len(far)), ("term", liked, divergence.TOP_TERMS)):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
            out += [(lang, source, part, *x, i) for i, x in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_documents", [1, 5, 1000])
def test_source_divergence(docs, min_documents):
    found = divergence.audit(docs, min_documents=min_documents)
    assert sorted(map(tuple, found.collect())) == audited(made_up_docs(), min_documents)


def test_language_scores(docs):
    rows = made_up_docs()
    # few common words and small shards, so that rare words and divided contexts occur
    found = language_model.score(docs, F.col("doc_id") % 3 != 0, common_words=6, shard_tokens=500)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    split = {t: [*re.findall(f"[^{SPACE}]+", lower(t or "")), " "] for _, t, *_ in rows}
    learned = Counter(w for i, t, *_ in rows if i is not None and i % 3 for w in split[t])
    total, room = sum(learned.values()), sum(learned.values()) + len(learned) + 1
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        words = split[row.text]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in learned for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / room) for w in words))
        assert row.score < 0


def test_pair_chances_equal_their_definition(spark):
    rows = [(i, t) for i, (_, t, *_) in enumerate(made_up_docs())]
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True), shard_tokens=700)
    split = [[*re.findall(f"[^{SPACE}]+", lower(t or "")), " "] for _, t in rows]
    one, two = Counter(w for words in split for w in words), Counter(p for words in split for p in zip([" ", *words], words))
    room, prior = sum(one.values()) + len(one) + 1, language_model.PRIOR
    for row in found.collect():
        pairs = zip([" ", *split[row.doc_id]], split[row.doc_id])
        want = sum(math.log10((two[c, w] + prior * (one[w] + 1) / room) / (one[c] + prior)) for c, w in pairs)
        assert row.score == pytest.approx(want, abs=row.n_tokens / language_model.STEPS)


def test_rising_sequences_are_searched_in_place():
    pick = np.random.default_rng(1)
    for top in (1, 5, 1000, 1 << 40, 1 << 62):
        for n in (0, 1, 7, 300):
            values = np.sort(pick.integers(0, top, n))
            asked = np.concatenate([pick.integers(0, top + 2, 50), values, values + 1])
            packed = EliasFano(values)
            assert (packed[np.arange(n)] == values).all()
            assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
            assert ((packed.find(asked) >= 0) == np.isin(asked, values)).all()


def runs_by_comparison(words, shortest):
    """All stretches with a smallest period, from every shift of the words against themselves."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if (len(stretch) >= max(shortest, 2 * period)
                    and not any(stretch[p:] == stretch[:-p] for p in range(1, period))):
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_a_comparison_of_all_shifts():
    pick = random.Random(5)
    for _ in range(1500):
        words = [pick.choice("abcde"[:pick.choice([1, 2, 3, 5])]) for _ in range(pick.randrange(60))]
        if words and pick.random() < 0.5:
            at, period = pick.randrange(len(words)), pick.randrange(1, len(words) + 1)
            words = words[:at] + [words[at + i % period] for i in range(len(words) - at) if at + i % period < len(words)]
        shortest = pick.choice([2, 4, 12])
        assert runs.examine(" ".join(words), shortest)[1] == runs_by_comparison(words, shortest)


def test_collapsed_texts(spark):
    line = "w1 w2 w3 w4 w5 w6 w7"
    texts = [None, "", " \n", line, f"before {line} {line}\n{line} w1 after", "na " * 50_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()}
    assert found == {0: (0, [], ""), 1: (0, [], ""), 2: (0, [], ""), 3: (7, [], line), 4: (24, [(1, 22, 7)], f"before {line} after"),
                     5: (50_000, [(0, 50_000, 1)], "na")}


@pytest.mark.parametrize("job", [divergence.audit, runs.periodic_runs, lambda docs: language_model.score(docs, F.lit(True))])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], EMPTY)).count() == 0
