"""Document operators against plain Python on small made-up texts."""

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from scoutbook.llm import (decontamination, line_dedup, near_duplicates, packing, personal_data, quality, token_counts,
                           token_files)
from scoutbook.llm.tables import ship_package
from scoutbook.llm.text_tokenizer import TextTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, content string, n_tokens string, size string, rank string"


def sentence(pick, n):
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, shared lines, odd and very long ones."""
    pick = random.Random(5)
    base = sentence(pick, 120)
    line = "This made-up Licence line of some length is shared by many."
    rows = {1: None, 2: "", 3: " \n\t", 4: "one two", 5: "One TWO", 6: base, 7: base, 8: base.upper(), 9: base + " more words here",
            10: base.replace(" ", "\n", 3), 11: "É a b  c ", 12: sentence(pick, 30_000), 13: "the same eight words " * 40}
    rows |= {20 + k: f"{sentence(pick, 12)}\n  {line if k % 2 else line.lower()}\n{sentence(pick, 9)}\n{line}" for k in range(7)}
    rows |= {40 + k: sentence(pick, pick.randint(1, 90)) for k in range(40)}
    words = base.split()
    for k in range(10):  # edited copies at all distances around the threshold
        edited = list(words)
        for at in pick.sample(range(120), k):
            edited[at] = "changed"
        rows[90 + k] = " ".join(edited)
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    ship_package(spark)
    return spark.createDataFrame([], SCHEMA)


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, texts, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that groups meet block by block
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_of_many_copies_apart_and_together(spark, monkeypatch):
    """Made-up texts: two families of edited copies with a common passage, lone texts with it, and an id with two texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    pick = random.Random(12)
    passage = sentence(pick, 30)
    families = [sentence(pick, 150) for _ in range(2)]
    rows = []
    for k in range(120):
        words = (passage + " " + families[k % 2]).split() if k < 90 else (passage + " " + sentence(pick, 25)).split()
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    rows += [(500, families[0]), (500, lone := sentence(pick, 40)), (501, lone)]
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for _ in range(20):
        for i, a in sets:
            for j, b in sets:
                if 4 * len(a & b) >= 3 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == set(label.items())
    assert label[501] == label[0] and len(set(label.values())) > 10


def test_line_dedup_equals_plain_python(spark, documents, texts, empty):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))

    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    out = line_dedup.drop_common_lines(documents, line_dedup.keep_bitmaps(documents))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 0
    assert line_dedup.drop_common_lines(empty, line_dedup.keep_bitmaps(empty)).count() == 0


def test_quality_measures_and_verdicts(spark, documents, texts, empty):
    rows = {r.doc_id: r for r in quality.judge(documents).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        seen = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not rows[13].kept and rows[6].kept and rows[12].kept
    assert {r.doc_id for r in quality.keep_good(documents).collect()} == {i for i, r in rows.items() if r.kept}
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.judge(empty).count() == 0 and quality.keep_good(empty).count() == 0


def test_vote_model_learns_which_rules_tell():
    good, symbols = [1] * 7, [-1, -1, -1, 1, 1, 1, 1]
    model = quality.VoteModel([(good, 900), (symbols, 80), ([1, 1, 1, -1, 0, 1, 1], 20)])
    assert model.probability(good) > 0.99 > 0.1 > model.probability(symbols)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memo_gives_the_library_ids(name, texts):
    encoder = TextTokenizer(definition(name))
    pick = random.Random(3)
    odd = ["a  b", " a", "a ", "a \n \nb", "x<|endoftext|> y", "a\0 b", "don't stop", "É́ a", None, "",
           *("".join(pick.choices("ab '\n\tÉé1. <| ", k=30)) for _ in range(2000)), *texts.values()]
    want = [np.array(encoder.library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in odd]
    assert encoder.encode(odd) == want


def test_token_counts_fill_and_use_the_cache(spark, documents, texts, empty, scratch):
    tokenizer, cache = definition("byte_bpe_50k.json"), f"{scratch}/cache"
    library = TextTokenizer(tokenizer).library
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    for _ in range(2):
        got = token_counts.count_tokens(documents, tokenizer, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want and len(got) == len(want)
        stored = spark.read.parquet(cache)  # one row for each distinct content, also after the second run
        assert stored.count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(empty, tokenizer, f"{scratch}/none").count() == 0


def test_token_files_round_trip(spark, documents, texts, scratch):
    tokenizer = definition("byte_bpe_50k.json")
    token_files.write_token_files(documents, tokenizer, 0, f"{scratch}/orc")
    at = 0
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/orc").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_ids_crc32(token_files.read_token_files(spark, f"{scratch}/orc")).collect()}
    for i, ids in zip(sorted(texts), TextTokenizer(tokenizer).encode([texts[i] for i in sorted(texts)])):
        ids += bytes(4)
        assert (rows[i].start, rows[i].n_tokens, np.array(rows[i].ids, "<u4").tobytes()) == (at, len(ids) // 4, ids)
        assert sums[i] == zlib.crc32(ids)
        at += len(ids) // 4


def test_packing_places_every_token_once(documents, texts, empty):
    tokenizer = definition("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(documents, tokenizer, 1, 256), 256).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_document[r.doc_id].append((r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    ids = TextTokenizer(tokenizer).encode(list(texts.values()))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in by_document.items()} == {
        i: x + b"\1\0\0\0" for i, x in zip(texts, ids)}
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack(packing.token_pieces(empty, tokenizer, 1, 256), 256).count() == 0


def test_cutting_patterns_meet_demand_near_the_optimum():
    draw = np.random.default_rng(0)
    # Items cut from 3000 full sequences fit into 3000 sequences again.
    items = np.concatenate([np.diff([0, *np.unique(draw.integers(1, 64, draw.integers(1, 6))), 64]) for _ in range(3000)])
    sizes, demand = np.unique(items, return_counts=True)
    patterns = packing.cutting_patterns(sizes, demand, 64)
    assert (sum(counts * times for counts, times in patterns) == demand).all()
    assert all((counts * sizes).sum() <= 64 for counts, _ in patterns)
    assert sum(times for _, times in patterns) <= 1.02 * 3000


def test_seeds_survive_any_two_changes_in_a_window():
    for a in range(13):
        for b in range(13):
            assert any({a, b}.isdisjoint(at + k for k, c in enumerate(mask) if c == "1")
                       for mask in decontamination.MASKS for at in range(14 - len(mask)))


def test_benchmark_passages_with_changed_words(spark, documents, texts):
    pick = random.Random(9)
    items = {1: sentence(pick, 30), 2: sentence(pick, 6), 3: None, 4: "", 5: sentence(pick, 14)}
    changed = items[1].split()
    for at in range(3, 30, 8):
        changed[at] = "other"
    found = {200: "before " + items[1] + " after", 201: " ".join(changed), 202: items[2].upper(), 203: items[5] + "!"}
    clean = {210: " ".join(items[1].split()[:9]), 211: " ".join(reversed(items[5].split())), 212: items[2].rsplit(" ", 1)[0]}
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([*found.items(), *clean.items()], "doc_id long, text string"))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(200, 1), (201, 1), (202, 2), (203, 5)}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_beyond_ascii(spark):
    # Made-up sentences; the documents hold them with typographic signs, or inside longer text without spaces.
    items = [(1, "she said 'wait' - the café isn't open before nine, so we walked on"), (2, "青い箱の中に小さな鍵が三つ入っていた"),
             (3, "пять зелёных лодок")]
    docs = [(1, "Then she said “wait”—the café isn’t open before nine,\u00a0so we walked on…"), (2, "昨日、青い箱の中に小さな鍵が三つ入っていたと聞いた。"),
            (3, "«пять зелёных лодок»"), (4, "昨日、赤い箱を見た。"), (5, "café")]
    got = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2), (3, 3)}
    assert all(r.n_words == r.n_equal for r in got)


def test_personal_data_strict_and_added(spark, empty):
    # Made-up addresses and numbers.
    text = ("é mail jo.do@example.com from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 or +1 (202) 555-0143. "
            "Order 20240115 of 2024-01-15. Please phone (202) 555-0143 today")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start:s.end], s.strict) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert got == {2: [], 3: [], 1: [
        ("email", "jo.do@example.com", True), ("ip", "10.0.0.255", True), ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (202) 555-0143", True), ("phone", "(202) 555-0143", False)]}
    assert personal_data.find_personal_data(empty).count() == 0


def plain_strict_spans(text):
    """Well-formed personal data by the plain patterns."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_strict_spans_equal_the_plain_patterns_on_random_texts():
    pick = random.Random(8)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "é", "a", "b.c", "x@y.de", "1", "25", "256", "0", "10.0.0.1", "4111 1111 1111 1111", "+1 202", "\n", "@@", "٣"]
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 14)))
        assert personal_data.strict_spans(text) == plain_strict_spans(text), text


@pytest.mark.parametrize("text", ["7" * 10**6, "a" * 10**6 + "@ b@", "1." * 500_000, "a@" * 300_000, "+1 " * 300_000, "call 202-555-0143, " * 20_000,
                                  "10.0.0.1 " * 50_000], ids=len)
def test_long_runs_are_read_in_proportion_to_their_length(text):
    # Made-up numbers for the test.
    judges = personal_data.fit_judges()
    start = time.process_time()
    personal_data.added_spans([text], [personal_data.strict_spans(text)], judges)
    assert time.process_time() - start < 20


def test_numbers_side_by_side_are_found_one_by_one():
    # Made-up numbers for the test.
    expected = {"call +1 (843) 555-7672 170.106.47.218 now": [("phone", "+1 (843) 555-7672")],
                "paid 4111111111111111 5500000000000004 today": [("card", "4111111111111111"), ("card", "5500000000000004")],
                "paid 4111 1111 1111 1111 5500 0000 0000 0004 today": [("card", "4111 1111 1111 1111"), ("card", "5500 0000 0000 0004")],
                "Tel:555-123-4567": [("phone", "555-123-4567")],
                "phone 555-123-4567 555-987-6543": [("phone", "555-123-4567"), ("phone", "555-987-6543")]}
    strict = [[s for s in personal_data.strict_spans(t) if s[1] != 1] for t in expected]
    assert not any(strict)
    added = personal_data.added_spans(list(expected), strict, personal_data.fit_judges())
    assert [[(personal_data.KINDS[k], t[a:b]) for a, k, b in sorted(row)] for t, row in zip(expected, added)] == list(expected.values())


def test_added_spans_on_held_out_texts():
    judges, pick = personal_data.fit_judges(), random.Random(77)
    made = [personal_data.made_up_span(pick) for _ in range(3000)]
    added = personal_data.added_spans([m[0] for m in made], [[] for _ in made], judges)
    right = sum((a, kind, b) in spans for (_, a, b, kind), spans in zip(made, added))
    assert right >= 0.97 * sum(map(len, added)) and right > 0.5 * sum(m[3] >= 0 for m in made)
