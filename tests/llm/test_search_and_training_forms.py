"""Token counts, fill-in-the-middle texts and ranked search against plain versions of the same rules.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import fill_in_middle, lexical_search, token_counts
from ledgerloom.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from ledgerloom.llm.impact_grid import ImpactGrid

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
ODD = [(None, "a text\nwithout an id"), (90, None), (91, ""), (92, " \n\t \n\n"), (93, "é\x1c Σ😀\n İ" * 3),
       (1, "one two"), (1, "one two"), (94, "holds <M> itself\nyes"), (95, "\n" * 70_000 + "end")]


def documents(spark, texts):
    rows = [*enumerate(texts, 100), *ODD]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"draws": F.lit("clash"), "n": F.lit(1), "terms": F.lit(None).cast("int"), "rank": F.lit(0)})


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(11)
    stock = ["".join(draw.choice("abcdefghijklmnoprstué") for _ in range(draw.randint(1, 9))) for _ in range(700)]
    return lambda n: "".join(draw.choice(stock) + draw.choice([" "] * 9 + ["\n", ", ", "  ", " 12"]) for _ in range(n))


@pytest.mark.parametrize("positions, kind", [
    (range(0, 3_000, 7), ArrayContainer), (range(500, 9_000), RunContainer), (range(0, 60_000, 3), BitmapContainer)])
def test_every_container_selects_positions_by_rank(positions, kind):
    positions = np.array([*positions, *(200_000 + p for p in positions)], np.int64)
    lines = BoundarySet(positions)
    assert {type(c) for c in lines.containers} == {kind}
    ranks = np.random.default_rng(1).permutation(len(positions))
    assert (lines.select(ranks) == positions[ranks]).all()


def plain_fill_in_middle(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h4 % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_documents_are_cut_at_line_ends_and_restored(spark, prose):
    docs = documents(spark, [prose(n) for n in (1, 5, 40, 300, 20_000)] + [f"a<\nS>{k}\n<" for k in range(40)])
    got = fill_in_middle.rearranged(docs).withColumn("restored", fill_in_middle.restored()).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    expected = Counter((i, *plain_fill_in_middle(i, t), t or "") for i, t in texts)
    assert Counter(map(tuple, got)) == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_of_rearranged_documents_follow_the_parameters(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\n").alias("text"))
    forms = Counter(r.form for r in fill_in_middle.rearranged(docs, 3, changed=40, suffix_first=25).collect())
    assert abs(forms["plain"] - 1_200) < 100 and abs(forms["spm"] - 200) < 60


def test_token_counts_equal_the_library_at_any_chunk_size(spark, prose):
    library = Tokenizer.from_file(VOCABULARY)
    texts = [prose(n) for n in (3, 200, 4_000)]
    texts += ["x<|endoftext|>Y " * 200, "unbroken" * 900, "7" * 3_000, "日本語の文章。" * 300, " " * 2_000 + "end",
              "we're they'll 'tis I've " * 120, "a \n \n\n b" * 300, "!?;:'s" * 500, "😀" * 1_500]
    docs = documents(spark, texts)
    expected = {}
    for r in docs.collect():
        text = r.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        expected[r.doc_id] = (len(text.encode()), n, n > 512)
    for chunk, overlap in ((40_000, 200), (301, 40), (64, 17)):
        got = token_counts.token_counts(docs.where("doc_id <> 95 or doc_id is null") if chunk < 100 else docs,
                                        VOCABULARY, chunk=chunk, overlap=overlap).collect()
        assert len(got) >= len(texts) + len(ODD) - 1
        for r in got:
            assert (r.n_bytes, r.n_tokens, r.over_limit) == expected[r.doc_id], (r.doc_id, chunk)


def plain_ranking(docs, queries, most):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    own = {}
    for q, text in queries:
        if q is not None:
            own.setdefault(q, set()).update(terms(text))
    out = set()
    for q, words in own.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out |= {(q, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:most], 1)}
    return out


def test_search_ranks_as_scoring_every_document_does(spark, prose):
    texts = [prose(random.Random(k).randint(1, 120)) for k in range(400)]
    docs = documents(spark, texts + texts[:30] * 3 + ["ONE Two_three", "x" * 5_000]).repartition(5)
    queries = [(k, texts[k * 9][:200]) for k in range(20)] + [
        (3, "another text of item three"), (50, None), (51, "--"), (52, "absentword"), (None, "one"), (53, "one TWO one")]
    items = spark.createDataFrame(queries, "item_id long, text string").withColumn("score", F.lit("clash"))
    expected = plain_ranking([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], queries, 50)
    assert {tuple(r) for r in lexical_search.ranked(docs, items).collect()} == expected
    assert {tuple(r) for r in lexical_search.ranked(docs, items, most_terms=100).collect()} == expected


def test_grid_prunes_but_keeps_ties():
    draw = np.random.default_rng(2)
    dense = draw.integers(0, 50, (60, 3_000)) * (draw.random((60, 3_000)) < 0.2)
    rows, columns = np.nonzero(dense)
    grid = ImpactGrid(rows, columns, dense[rows, columns], *dense.shape)
    ids = draw.permutation(3_000)
    for own in (np.array([3]), np.arange(0, 60, 4), np.arange(60)):
        total = dense[own].sum(axis=0)
        best = np.lexsort((ids, -total))[:20]
        columns, scores = grid.best(own, ids, 20)
        order = np.lexsort((ids[columns], -scores))
        assert (columns[order] == best).all() and (scores[order] == total[best]).all()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert fill_in_middle.rearranged(docs).count() == 0
    assert token_counts.token_counts(docs, VOCABULARY).count() == 0
    assert lexical_search.ranked(docs, some).count() == lexical_search.ranked(some.toDF("doc_id", "text"), items).count() == 0
