"""The text operators against brute force, exact round trips and held-out labels.

All personal data, credentials and damaged texts here are made up for the tests.
"""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import (bpe, crf, decontamination, licenses, line_dedup, pii, quality, secrets, text_dedup, warc)

ODD = [(None, "a text without an id"), (90, None), (91, ""), (92, " \n\t "), (93, "é\x1c Σ😀 İ" * 3), (1, "one two"),
       (1, "one two")]


def documents(spark, texts):
    rows = [*enumerate(texts, 100), *ODD]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"key": F.lit("clash"), "start": F.lit(1), "label": F.lit(None).cast("int")})


@pytest.fixture(scope="module")
def sentences():
    draw = random.Random(5)
    stock = ["".join(draw.choice("abcdefghijklmnoprstu") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    return lambda n: " ".join(draw.choice(stock) for _ in range(n))


def test_tokens_equal_the_library_and_decode(spark):
    docs = documents(spark, ["It's 2 o'clock, ΑΣ!", "x<|endoftext|>Y", "haha" * 40, "word " * 2000])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = bpe.encoded(docs, bpe.default_vocabulary()).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.n_tokens, r.decoded) == (ids, len(ids), library.decode(ids, skip_special_tokens=False))


def test_personal_data_is_found_and_redacted(spark):
    text = "Mail jo@x.example.com or call +1 (555) 010-9999 now.\ncard 4111 1111 1111 1111 at 10.0.0.1 phone (017) 555-7713"
    docs = documents(spark, [text, "nothing in 2024"])
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert [found[100][f"n_{k}"] for k in pii.KINDS] == [1, 1, 1, 1]
    assert found[100].spans.endswith(f"phone:{text.index('(017)')}:{len(text)}") and found[101].spans == found[91].spans == ""
    clean = {r.doc_id: r.text for r in pii.redacted(docs).collect()}
    assert clean[100] == "Mail [EMAIL] or call [PHONE] now.\ncard [CARD] at [IP] phone [PHONE]"
    assert clean[101] == "nothing in 2024" and clean[90] is None


def test_written_out_addresses_are_found_without_digits_or_at_signs(spark):
    texts = ["Please send the plan to lena at studio dot example dot net before the talk",
             "our contact is rosa.diaz (at) example.org and she answers", "kim(at)example.org"]
    addresses = ["lena at studio dot example dot net", "rosa.diaz (at) example.org", "kim(at)example.org"]
    docs = documents(spark, [*texts, "... he looked at the dot on the map and mail came at noon"])
    found = {r.doc_id: r.spans for r in pii.personal_data(docs).collect()}
    clean = {r.doc_id: r.text for r in pii.redacted(docs).collect()}
    for k, (text, address) in enumerate(zip(texts, addresses), 100):
        assert found[k] == f"email:{text.index(address)}:{text.index(address) + len(address)}"
        assert clean[k] == text.replace(address, "[EMAIL]")
    assert found[103] == "" and clean[103].startswith("... he looked")


def test_the_field_labels_as_the_full_search_would():
    field = crf.Crf(pii.LABELLED)
    lines = [crf.MARKED.sub(r"\2", line).split() for line in pii.LABELLED]
    every = [[], *lines, sum(lines, []), ["..."]]
    for words, found in zip(every, field.decode(every)):
        rows = [[field.known[f] for f in own if f in field.known] for own in crf.features(words)]
        path = field.paths([np.array([field.weights[r].sum(axis=0) for r in rows])])[0] if words else []
        assert found == [(k, field.labels[x]) for k, x in enumerate(path) if x]


def test_secrets_by_pattern_and_by_character_model(spark, sentences, sf0001):
    samples = secrets.labelled_samples(spark.read.parquet(f"{sf0001}/documents.parquet"))
    token = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()
    docs = documents(spark, [f"a {token} b", "password = 'abcdefghijkl' and secret: short", "AKIA" + "Z9" * 8,
                             "an_ordinary_identifier_of_words", sentences(300), "f" * 50_000])
    found = {r.doc_id: r for r in secrets.secret_spans(docs, samples).collect()}
    assert found[100].spans == f"random:2:{2 + len(token)}"
    assert found[101].spans == "assign:0:24" and found[102].n_access == 1 and found[105].spans == "hex:0:50000"
    assert found[103].spans == found[104].spans == found[91].spans == ""


def test_licence_notices(spark, sentences):
    docs = documents(spark, [f"{sentences(40)}\nLicensed under CC BY-NC 4.0.", f"İ RELEASED under the\n MIT license. {sentences(9)}",
                             sentences(200), licenses.TEMPLATES[4][1]])
    found = {r.doc_id: (r.license, r.start) for r in licenses.license_notices(docs).collect()}
    assert {k: v[0] for k, v in found.items()} == {100: "CC-BY-NC-4.0", 101: "MIT", 103: "MIT"} and found[101][1] == 2


def test_licence_headers_and_full_texts(spark):
    texts = dict(sorted(licenses.full_texts(), key=lambda x: len(x[1])))
    later = "either version 3 of the License, or (at your option) any later version"
    header = (licenses.GNU_HEADER + licenses.GNU_REST).format(name="General Public License", version=later)
    expected = [*texts, "GPL-3.0-or-later", "GPL-3.0-only", "Apache-2.0"]
    docs = documents(spark, [*texts.values(), header, texts["GPL-3.0-only"][:700], texts["Apache-2.0"][:600]])
    found = licenses.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(expected, 100))
    assert {"BSD-2-Clause", "BSD-3-Clause", "MIT", "AGPL-3.0-only", "CC-BY-NC-4.0"} <= texts.keys()


def test_a_licence_notice_next_to_a_repeated_pair():
    known = licenses.Templates([("MIT", "Released under the MIT License.")], licenses.LEAST_DICE)
    assert known.found("released under the MIT, the MIT license") == [("MIT", 6 / 7, 0, 3)]


def test_benchmark_passages_within_the_edit_budget(spark, sentences):
    item = sentences(40)
    changed = item[:50] + "X" + item[52:120] + item[121:]
    docs = documents(spark, [f"{sentences(30)} {item.upper()} end", f"{sentences(9)}\n{changed}", sentences(400),
                             item[: len(item) // 2]])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.distance) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert found.keys() == {100, 101} and found[100] == (7, 0) and 0 < found[101][1] <= 3
    assert decontamination.without_contaminated(docs, benchmark).count() == docs.count() - 2


def test_contaminated_rows_go_whatever_their_id(spark, sentences):
    item, clean = sentences(20), sentences(30)
    docs = spark.createDataFrame([(None, f"a {item}"), (None, clean), (1, item), (1, clean), (2, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = decontamination.without_contaminated(docs, benchmark).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, clean), (1, clean), (2, None)], key=str)


def test_short_benchmark_items_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Well: who wrote\nHamlet?"), (2, "who wrote hamlets"), (3, "who wrote Hamlex?"),
                                  (4, "hamlets, not Hamlet, who wrote hamlet")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who wrote Hamlet"), (8, "?"), (9, ""), (10, "hamlet")],
                                      "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 6, 22, 0), (1, 10, 16, 22, 0), (4, 7, 21, 37, 0),
                                               (4, 10, 13, 19, 0)]


def test_repeated_passages_keep_the_first(spark, sentences):
    passage, short = f"{sentences(30)}\n{sentences(30)}", sentences(9)
    docs = documents(spark, [f"{short}\n{passage}\nown end", f"start\n{passage.upper()}\n{short}", f"{short}\nmore"])
    row, = line_dedup.shortened(docs).collect()
    assert (row.doc_id, row.text) == (101, "start\n") and row.removed[0].first_doc_id == 100
    assert line_dedup.shortened(docs.limit(0)).count() == 0


def test_every_repeated_line_goes_where_one_word_is_enough(spark):
    docs = spark.createDataFrame([(1, "a short line\nfirst"), (2, "second\nA  short line\nend\nfirst")],
                                 "doc_id long, text string")
    row, = line_dedup.shortened(docs, least_words=1).collect()
    assert (row.doc_id, row.text, len(row.removed)) == (2, "second\nend\n", 2)
    assert line_dedup.shortened(docs).count() == 0


def test_near_duplicate_texts(spark, sentences):
    base = sentences(200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 20)]
    docs = documents(spark, [*near, near[0].upper(), sentences(200), "one  TWO"])
    found = {r.doc_id: r for r in text_dedup.near_duplicates(docs).collect()}
    assert {found[k].component_id for k in range(100, 111)} == {100} and found[111].kept
    assert found[112].component_id == 1 and found[91].n_shingles == 0 and found[91].kept
    assert sorted(r.doc_id or 0 for r in text_dedup.one_of_each(docs).collect()) == [0, 1, 90, 91, 92, 93, 100, 111]


def test_variants_of_one_text_group_as_all_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "TILE", 40)
    chance = random.Random(5)
    base = [f"word{k}" for k in range(120)]
    texts = []
    for _ in range(240):  # invented variants, many of them just too different to link
        own = list(base)
        for place in chance.sample(range(120), chance.choice([2, 4, 5, 6, 7])):
            own[place] = f"other{chance.randrange(10**6)}"
        texts.append(" ".join(own))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    component = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 75 * len(one | other) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 1 < len(set(component)) < len(sets)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in text_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(component))


def test_quality_of_held_out_documents(spark, sentences):
    texts = [sentences(60) if k % 3 else "| ".join(sentences(60).split()) for k in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(100 + k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    rows = quality.quality_scores(docs, labels).where("held_out and doc_id >= 100").collect()
    assert rows and all(r.predicted == int((r.doc_id - 100) % 3 > 0) for r in rows)
    assert quality.trained(docs, labels.limit(0)).weights == []


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "WARC/1.1\r\n\r\nä"), (2, None, "WARC/1.1\r\n\r\nä"), (3, "a\r\nb: c", None),
                                   (None, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    read = warc.read_archives(spark, f"{scratch}/archives")
    got = {r.record_id: r for r in read.collect()}
    assert bytes(got["<urn:x-page:2>"].payload).decode() == "WARC/1.1\r\n\r\nä"
    assert got["<urn:x-page:1>"].refers_to == "<urn:x-page:2>" and got["<urn:x-page:1>"].payload_bytes == 14
    assert got["<urn:x-page:3>"].target_uri == "a b: c" and len(got) == 4
    assert read.where("record_type = 'revisit'").count() == 1


def test_passages_inside_lines_are_found_and_nothing_else_goes(spark, sentences):
    draw = random.Random(8)
    planted = [sentences(draw.randint(55, 100)) for _ in range(40)]  # invented passages, put into the middle of lines
    texts = []
    for k in range(240):
        own = [sentences(draw.randint(1, 60)) for _ in range(4)]
        if k % 2:
            own[2] = f"{sentences(draw.randint(1, 30))} {planted[k % 40]} {sentences(draw.randint(1, 30))}"
        texts.append("\n".join(own))
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in line_dedup.shortened(docs).collect()}
    seen, expected = set(), set()
    for k in range(1, 240, 2):
        if k % 40 in seen:
            expected.add(100 + k)
        seen.add(k % 40)
    assert set(got) == expected
    for doc_id, r in got.items():
        text, passage, (gone,) = texts[doc_id - 100], planted[(doc_id - 100) % 40], r.removed
        # the whole passage goes, and beside it only words that happen to stand there in an earlier text too
        out = text[gone.start:gone.end].split()
        assert passage in text[gone.start:gone.end] and all(
            any(" ".join(out[k:k + 50]) in t for t in texts[:doc_id - 100]) for k in range(len(out) - 49))
        assert r.text == "".join(text[s.start:s.end] for s in r.kept) == text[:gone.start] + text[gone.end + 1:]


def test_passages_of_just_enough_words_are_found_to_the_word(spark, sentences):
    draw = random.Random(9)
    planted = [sentences(draw.randint(50, 53)).split() for _ in range(60)]  # invented, wrapped anew in each text
    rows = []
    for k in range(120):
        passage = "".join(w + draw.choice("     \n") for w in planted[k % 60]).strip()
        rows.append((k, f"é{k} {sentences(20)} before{k} ", passage, f" after{k} {sentences(20)}"))
    short = sentences(49)
    rows += [(k, f"x{k} ", short, f" y{k}") for k in (200, 201)]
    docs = spark.createDataFrame([(k, a + b + c) for k, a, b, c in rows], "doc_id long, text string")
    got = {r.doc_id: (r.text, [(x.words, x.first_doc_id) for x in r.removed]) for r in line_dedup.shortened(docs).collect()}
    assert got == {k: (a + c[1:], [(len(planted[k - 60]), k - 60)]) for k, a, _, c in rows[60:120]}


def test_one_word_that_goes_on_and_on_is_a_repeat(spark):
    docs = spark.createDataFrame([(1, "so " * 75 + "end")], "doc_id long, text string")
    row, = line_dedup.shortened(docs).collect()
    assert row.text == "so end" and row.removed[0].words == 74


def test_one_line_in_most_documents_is_removed_from_all_but_the_first(spark, sentences):
    common = sentences(60)
    docs = documents(spark, [f"é {sentences(8)}\n{common}\n{sentences(5)}" for _ in range(1_500)])
    got = line_dedup.shortened(docs).collect()
    assert {r.doc_id for r in got} == set(range(101, 1_600)) and not any(common in r.text for r in got)
