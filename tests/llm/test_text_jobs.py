"""Text operators against plain models, on small rows that include nulls, empty, repeated and very long texts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from durableframe.llm import (components, decontamination, packing, quality_model, quality_rules, repeats, simhash,
                              surrogates, token_files)
from durableframe.llm.encoding import TextEncoder
from durableframe.session import scratch_path


def prose(seed, n):
    """Made-up words, few enough to repeat."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "lo", "mi", "ter", "sun"]) for _ in range(r.randint(1, 4))) for _ in range(n))


ODD = [(None, None), (None, prose(1, 30)), (90, None), (91, ""), (92, " \n\t"), (93, "one"), (94, "Ünï ¿? ço\x0bde"),
       (95, prose(2, 20_000)), (96, "a " * 300), (97, "same"), (97, "same")]


def test_encoder_matches_the_tokenizer(tokenizer):
    own, plain = TextEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    texts = ["It's 12.5%, DON'T; x.'s ,' ''s", "İSTANBUL ΑΣ a\x0bb\x1cc　d ﬁ é Á", "<|endoftext|> <|ENDOFTEXT|>",
             "a" * 500, *(t for _, t in ODD if t)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert own.encode(None) == own.encode("") == b""


def rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_count(docs):
    rows = [*ODD, (1, "a|b\na|b\n\n\n c"), (2, "p q r s t u v w x " * 3), (3, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8")]
    got = quality_rules.judge(docs(rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((i, *rules(t)) for i, t in rows)


def test_hosts_with_many_failures_lose_all_documents(docs):
    good, bad = prose(3, 60), "short"
    rows = docs([(i, prose(i, 60)) for i in range(60)], "clean").union(docs([(100 + i, bad) for i in range(60)], "spam")) \
        .union(docs([(200, good)], "spam")).union(docs([(300, good)], None)).union(docs([(301, good)], "new"))
    kept = {r.doc_id for r in quality_rules.judge(rows).filter("kept").collect()}
    assert kept == {*range(60), 300, 301}


def test_near_copies_match_brute_force(docs):
    base = prose(5, 400).split()
    edited = [(i, " ".join(base[:i * 9] + ["new"] + base[i * 9 + 1:])) for i in range(40)]  # one word differs
    rows = [*ODD, *edited, *((500 + i, prose(100 + i, 80)) for i in range(60))]
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    name = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_copies(docs(rows)).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], f"{p:016x}", name[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.near_copies(docs([])).count() == 0


def test_large_leaves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 10)
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"))
    roots = components.components(links)
    assert {r.root for r in roots.collect()} == {min(prints)} and roots.count() == len(prints) - 1


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}


@pytest.mark.parametrize("run_rows", [20_000, 4, 1])
def test_shared_passages_match_brute_force(docs, monkeypatch, run_rows):
    monkeypatch.setattr(repeats, "RUN_ROWS", run_rows)
    long, cut = prose(7, 80), prose(8, 49)
    rows = [*ODD, *((i, f"{prose(i, 30 + i)} {long} {prose(50 + i, 20)}") for i in range(1, 9)),
            (20, f"{prose(20, 40)} {cut} x"), (21, f"{cut} y {prose(21, 70)}"), (22, " ".join(long.split()[10:70])),
            (23, prose(23, 60) + " | " + prose(23, 60)), (24, None)]
    seen, words = defaultdict(set), [(i, (t or "").split()) for i, t in rows if i is not None]
    for i, w in words:
        for k in range(len(w) - 49):
            seen[tuple(w[k:k + 50])].add(i)
    want = {i: len({x for k in range(len(w) - 49) if len(seen[tuple(w[k:k + 50])]) > 1 for x in range(k, k + 50)}) for i, w in words}
    got = {r.doc_id: r.n_shared_words for r in repeats.shared_passages(docs(rows)).collect()}
    assert got == {i: n for i, n in want.items() if n}


def test_one_differing_word_is_never_taken_for_equal(docs):
    # Words made up for the test: among so many, some pairs agree in the low 16 bits of any hash.
    cut = prose(8, 49)
    rows = docs([(i, f"{cut} w{i}") for i in range(3000)])
    assert repeats.shared_passages(rows).count() == 0
    assert repeats.shared_passages(rows.union(docs([(5000, f"{cut} w7 end")]))).count() == 2


def test_leaks_are_found_and_verified(spark, docs, monkeypatch):
    items = [(i, f"{prose(900 + i, 25)}? {prose(950 + i, 6)}.") for i in range(30)] + [(30, None), (31, ""), (None, "x y")]
    rows = [*ODD, (1, f"{prose(1, 300)} {items[3][1]} {prose(2, 10)}"), (2, items[4][1].upper()), (3, items[5][1].split("?")[0]),
            (4, prose(44, 500)), (5, items[6][1] + " " + items[7][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(docs(rows), table)
    assert set(map(tuple, found.select("doc_id", "item_id").collect())) == {(1, 3), (2, 4), (5, 6), (5, 7)}
    kept = Counter(i for i, _ in rows) - Counter([1, 2, 5])
    assert Counter(r.doc_id for r in decontamination.without_items(docs(rows), table).collect()) == kept
    scores = set(map(tuple, found.collect()))
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 900)
    assert set(map(tuple, decontamination.find_items(docs(rows), table).collect())) == scores
    assert decontamination.without_items(docs(rows), table).count() == sum(kept.values())
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_items(docs(rows), none).count() == len(rows)
    assert decontamination.find_items(docs(rows), none).count() == 0


def test_wand_returns_what_full_scoring_returns():
    items = [decontamination.read_item(i, prose(i, 12)) for i in range(200)]
    index = decontamination.ItemIndex(items, 0.4)
    for seed in range(40):
        query = set(prose(seed, 9).split()) | set(prose(1000 + seed, 20).split())
        scores = defaultdict(float)
        for term in query:
            for k, w in index.postings.get(term, ()):
                scores[k] += w
        want = {k: round(s, 9) for k, s in scores.items() if s >= 0.4}
        assert {k: round(s, 9) for k, s in index.search(query)} == want


def test_token_files_and_packing_keep_every_token(docs, spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 15)
    plain = Tokenizer.from_file(tokenizer)
    rows = [*ODD, *((i, prose(i, i * 7)) for i in range(60))]
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows]
    check = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    read = token_files.read_documents(token_files.write_tokens(docs(rows), scratch_path(spark, "tokens"), tokenizer)).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in read) == Counter((i, len(x), check(x)) for i, x in ids)
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    order = [r.doc_id for r in sorted(read, key=lambda r: r.start) if r.doc_id is not None]
    assert order == sorted(order)
    packed = packing.pack_documents(docs(rows), tokenizer, capacity=512).collect()
    want = Counter((i, k // 512, k, len(x[k:k + 512]), check(x[k:k + 512])) for i, x in ids for k in range(0, len(x), 512))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    bins = defaultdict(list)
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 512
    assert len(bins) <= -(-sum(len(x) for _, x in ids) // 512) + 6


def test_crossover_keeps_every_piece_once():
    lengths = [random.Random(i).randint(1, 60) for i in range(300)]
    a = packing.best_fit(range(300), lengths, [], 100)
    b = packing.best_fit(range(299, -1, -1), lengths, [], 100)
    child = packing.inject(a, b[:20], lengths, 100)
    assert sorted(i for x in child for i in x) == list(range(300))
    assert all(sum(lengths[i] for i in x) <= 100 for x in child)


def test_an_earlier_packing_is_never_lost():
    lengths = [random.Random(i).randint(20, 60) for i in range(120)]
    best = packing.evolve(lengths, 100, [], 1)
    for seed in range(5):
        again = packing.evolve(lengths, 100, [[50, 50]], seed, best)
        assert len(again) <= len(best) and sorted(i for b in again for i in b) == list(range(120))


def test_few_pieces_are_packed_as_well_as_possible():
    def fewest(lengths, rooms=()):
        """Try every bin for every piece."""
        if not lengths:
            return len(rooms)
        n, rest = lengths[0], lengths[1:]
        tried = [fewest(rest, (*rooms[:k], r - n, *rooms[k + 1:])) for k, r in enumerate(rooms) if r >= n]
        return min([*tried, fewest(rest, (*rooms, 20 - n))])

    for seed in range(30):
        lengths = [random.Random(100 * seed + i).randint(3, 14) for i in range(7)]
        assert len(packing.evolve(lengths, 20, [], seed)) == fewest(lengths)


def test_spanning_links_join_what_all_pairs_join():
    r = random.Random(3)
    for blocks in (1, 2):
        prints = [sum(1 << b for b in r.sample(range(24), r.randint(0, 6))) for _ in range(150)]
        fp, side = np.array(prints, "i8"), np.array([r.randrange(blocks) for _ in prints])
        links = list(simhash._spanning(fp, side, 3))
        pairs = [(a, b) for i, a in enumerate(prints) for j, b in enumerate(prints[:i])
                 if (a ^ b).bit_count() <= 3 and (blocks == 1 or side[i] != side[j])]

        def groups(edges):
            name = {p: p for p in prints}
            for a, b in edges:
                if name[a] != name[b]:
                    old, new = name[a], name[b]
                    name = {p: new if n == old else n for p, n in name.items()}
            found = defaultdict(set)
            for p, n in name.items():
                found[n].add(p)
            return set(map(frozenset, found.values()))

        assert all((a ^ b).bit_count() <= 3 for a, b in links) and groups(links) == groups(pairs)


def test_quality_model_on_held_out_texts(spark, docs):
    junk = lambda i: " ".join(w.upper() + "!!" for w in prose(i, 80).split())
    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 80)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)] + [(121, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit(docs(rows), labels)
    got = docs([*rows, *ODD]).select("doc_id", quality_model.score(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got)
    held = [r for r in got[:200] if r.doc_id >= 120]
    assert sum((r.s >= 0.3) == (r.doc_id % 4 != 0) for r in held) >= 78
    assert quality_model.fit(docs(rows), labels.filter("quality = 1")) is None


def test_surrogates(docs):
    # All addresses, numbers, names and secrets here are made up for the test.
    text = ("Mail a.Bc12@mail.example.com, call +1 (212) 555-0134 or see 10.20.30.40. Card 4111 1111 1111 1111, order "
            "4111111111111112. token = \"0123456789abcdef0123\" Mrs. Anna Roth met Mr. Roth. Госпожа Иванова. v 1.2.3")
    rows = [*ODD, (1, text), (2, text), (3, "a.Bc12@mail.example.com"), (4, "plain text, nothing to hide: 12 of 34")]
    frame = docs(rows)
    out = surrogates.replace_entities(frame, "key")
    assert out.columns == frame.columns and out.count() == len(rows)
    new = {r.doc_id: r.text for r in out.collect() if r.doc_id is not None}
    assert all(new[i] == t for i, t in rows if i is not None and i not in (1, 2, 3))
    assert new[1] == new[2] and new[3] in new[1]
    shape = (r"Mail [a-z]\.[A-Z][a-z]\d\d@example\.(com|net|org), call \+1 \(\d{3}\) \d{3}-\d{4} or see (\d+\.){3}\d+\. "
             r"Card 4\d{3} \d{4} \d{4} \d{4}, order 4111111111111112\. token = \"[0-9a-f]{20}\" "
             r"Mrs\. \w+ (\w+) met Mr\. (\w+)\. Госпожа [А-Я][а-я]+а\. v 1\.2\.3")
    found = re.fullmatch(shape, new[1])
    assert found and found[3] == found[4] != "Roth"


def test_surrogates_stay_distinct(docs):
    rows = [(i, f"see 10.0.{i // 250}.{i % 250}") for i in range(2000)] + [(5000 + i, f"Mrs. {a}{b} Roth") for i, (a, b) in
                                                                          enumerate((a, b) for a in "BCDFGHKL" for b in ("ina", "ora", "ela"))]
    out = {r.text for r in surrogates.replace_entities(docs(rows), "key").collect()}
    assert len(out) == len(rows) and not out & {t for _, t in rows}


def test_every_mention_and_kind_is_replaced(docs):
    # All names, numbers and secrets here are made up for the test.
    private = {"password: 1234567890123456": "1234567890123456", "ssn 123-45-6789 ok": "123-45-6789", "to DE89 3704 0044 0532 0130 00 now": "3704 0044",
               "host 2001:db8:0:0:1:0:0:1 up": "db8:0:0:1", "ring +4915112345678 now": "15112345678", "api_key=Ab3dEf6hIj9 x": "Ab3dEf6hIj9"}
    rows = [(i, t) for i, t in enumerate(private)] + [
        (50, "Mrs. Anna Roth wrote. Anna Roth left. Later Roth came back, says Rothman."), (51, "Anna Roth is not announced here"),
        (52, "Dr. Roth and Dr. Ben Roth. Ben's dog"), (53, "at 12:30:45 std::vector 3-4-5, ratio 2:1, No 1234567890123456")]
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs(rows), "key").collect()}
    for i, (text, secret) in enumerate(private.items()):
        assert new[i] != text and secret not in new[i] and len(new[i]) == len(text), new[i]
    found = re.fullmatch(r"Mrs\. (\w+) (\w+) wrote\. (\w+) (\w+) left\. Later (\w+) came back, says Rothman\.", new[50])
    assert found[1] == found[3] != "Anna" and found[2] == found[4] == found[5] != "Roth"
    assert new[51] == rows[-3][1] and new[53] == rows[-1][1]
    found = re.fullmatch(r"Dr\. (\w+) and Dr\. (\w+) (\w+)\. (\w+)'s dog", new[52])
    assert found[1] == found[3] and found[2] == found[4] != "Ben"
