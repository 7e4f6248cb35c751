"""Decontamination, near duplicates, licenses and personal data against direct readings."""

import os
import random

import pytest

from placeflow.llm.decontamination import find_contamination, winnowing_sizes
from placeflow.llm.licenses import Template, scan_licenses
from placeflow.llm.near_duplicates import near_duplicates
from placeflow.llm.personal_data import find_personal_data
from tests.llm import brute

DOCS = "doc_id bigint, text string, item string, score int, row string"


def table(spark, rows, schema=DOCS):
    width = schema.count(",") + 1
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)


def corpus(spark, name, table_name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, f"{table_name}.parquet")
    return spark.read.parquet(path)


def made_up_texts(seed, rows, vocabulary, longest):
    draw = random.Random(seed)
    marks = [" ", " ", " ", ", ", "\n", ". ", "  "]
    return [(i, "".join(draw.choice(vocabulary) + draw.choice(marks)
                        for _ in range(draw.randrange(longest)))) for i in range(rows)]


def test_every_span_holds_a_whole_window():
    for span in range(1, 15):
        gram, grams, hop = winnowing_sizes(span)
        assert min(gram, grams, hop) >= 1
        assert hop - 1 + gram + grams - 1 <= span


@pytest.mark.parametrize("short", [False, True])
def test_contamination_equals_direct_reading(spark, short):
    docs = made_up_texts(1, 150, ["a", "B", "c", "é", "7"], 60)
    docs += [(900, None), (901, ""), (902, "?!"), (None, docs[5][1])]
    items = made_up_texts(2, 12, ["a", "b", "c", "É", "7"], 30)
    items = [(i, t) for i, t in items if len(brute.words(t)) >= 10]
    items += [(70, docs[3][1]), (70, docs[4][1] + " a"), (71, docs[3][1]), (72, None), (73, "--")]
    if short:
        items += [(80, "é 7 a b"), (None, "a b")]
    found = find_contamination(table(spark, docs), table(spark, items, "item_id bigint, text string, w int"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == brute.contamination(docs, items)


def test_contamination_of_a_corpus(spark):
    docs, items = (corpus(spark, "sf0.001", t) for t in ("documents", "benchmark"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids)
           for r in find_contamination(docs, items).collect()}
    want = brute.contamination([(r.doc_id, r.text) for r in docs.collect()],
                               [(r.item_id, r.text) for r in items.collect()])
    assert got == want


def test_contamination_without_items_or_documents(spark):
    docs, none = table(spark, [(1, "a b")]), table(spark, [], "item_id bigint, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_contamination(docs.limit(0), none).count() == 0


def expected_groups(docs):
    sets = {i: brute.shingles(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    return {i: (len(sets[i]), c) for i, c in brute.groups(sets, links).items()}


def near_copies(seed):
    draw = random.Random(seed)
    docs = []
    for base in range(6):
        text = [f"w{draw.randrange(500)}" for _ in range(draw.choice([7, 60, 300]))]
        for _ in range(12):
            copy = list(text)
            for _ in range(draw.randrange(max(2, len(text) // 50 + 2))):
                copy[draw.randrange(len(copy))] = "X" * draw.randrange(1, 9)
            docs.append((len(docs) * 7 % 101 + 101 * base, " ".join(copy)))
    return docs


@pytest.mark.parametrize("seed", [3, 4])
def test_near_duplicates_equal_direct_reading(spark, seed):
    docs = near_copies(seed) + [(9000, None), (9001, ""), (9002, " \n"), (9003, "one TWO"),
                                (9004, "One\ttwo"), (9005, "one two three")]
    got = near_duplicates(table(spark, docs + docs[:3])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(docs)
    assert len(got) == len(docs) + 3
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_that_resemble_each_other_but_no_centre(spark):
    draw = random.Random(8)
    text = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(300):
        copy = list(text)
        for place in draw.sample(range(200), 4):
            copy[place] = f"x{draw.randrange(10**6)}"
        docs.append((i, " ".join(copy)))
    got = near_duplicates(table(spark, docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(docs)


def test_near_duplicates_of_a_corpus(spark):
    docs = corpus(spark, "sf0.001", "documents")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == expected_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_license_names_and_changed_notices(spark):
    notice = ("Redistribution and use in source and binary forms, with or without any "
              "modification, are permitted provided that the following conditions are met")
    docs = [(1, "Released under the MIT License. MIT license, mit-license!"), (2, None), (3, ""),
            (4, "cc by-nc; the GNU General Public License"), (5, notice), (6, "of the use and in"),
            (7, "gnu general license"), (1, "Apache License"), (None, "cc\nby")]
    got = sorted(map(tuple, scan_licenses(table(spark, docs)).collect()), key=str)
    by_id = {r[0]: r for r in got if r[0] != 1}
    assert [r[1:7] for r in got if r[0] == 1] == [(2, 1, 0, 0, "apache", "apache"),
                                                  (9, 3, 3, 7, "mit", "mit")] or \
           [r[1:7] for r in got if r[0] == 1] == [(9, 3, 3, 7, "mit", "mit"),
                                                  (2, 1, 0, 0, "apache", "apache")]
    assert by_id[2][1:] == by_id[3][1:] == (0, 0, None, None, "", "", 0.0)
    assert by_id[4][1:7] == (8, 2, 0, 4, "cc-by,gpl", "cc-by,gpl")
    assert by_id[5][2:7] == (0, None, None, "", "bsd") and 0.6 <= by_id[5][7] < 1
    assert by_id[6][6] == by_id[7][6] == ""
    assert by_id[None][1:] == (2, 1, 0, 0, "cc-by", "cc-by", 1.0)
    with pytest.raises(ValueError):
        scan_licenses(table(spark, docs), [Template("x", "one", True)])


def test_license_names_of_a_corpus(spark):
    docs = corpus(spark, "sf0.01", "documents")
    names = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by",
             "mit": "mit license"}
    got = {r[0]: r[1:6] for r in scan_licenses(docs).collect()}
    for row in docs.collect():
        w = brute.words(row.text)
        at = {k: [i for i in range(len(w)) if w[i:i + len(v.split())] == v.split()]
              for k, v in names.items()}
        starts = sorted(sum(at.values(), []))
        assert got[row.doc_id] == (len(w), len(starts), *(starts[:1] or [None]), *(starts[-1:] or [None]),
                                   ",".join(sorted(k for k in at if at[k])))


# Made-up identifiers in the odd places that the formats allow.
PIECES = ["a@b.c", "a@b..c", "_x@d-e.f.", "@", "+1 (555) 010-9999", "+", "12.34.56.78", "1.2.3.4.5",
          "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 15, "5 4", "--", "é", "𝄞",
          " ", "007", ".", "x1", "30569309025904", "+12345678901234567", "1" * 40]


def test_personal_data_equals_direct_reading(spark):
    draw = random.Random(6)
    docs = [(i, draw.choice(["", " "]).join(draw.choices(PIECES, k=draw.randrange(30))))
            for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, "a.b" * 20000), (1003, "1 " * 20000), (1003, "a@b.c"),
             (None, "a@b.c")]
    got = find_personal_data(table(spark, docs)).collect()
    key = str
    assert sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in got), key=key) == sorted(
        ((i, brute.personal_data(t)) for i, t in docs), key=key)
    assert all(set(r.base) <= set(r.spans) for r in got)


def test_contexts_reveal_identifiers_without_a_fixed_format(spark):
    # Made-up phone numbers; the last text lacks the country code.
    docs = [(i, f"call +1 (555) 010-{i:04d} now") for i in range(1000, 1006)]
    docs += [(1, "call (555) 010-7777 now"), (2, "order 010-7777x late")]
    got = {r.doc_id: r for r in find_personal_data(table(spark, docs)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].spans] == [("phone", 11, 19)]
    assert got[1].base == [] and got[2].spans == []
