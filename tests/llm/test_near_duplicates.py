import random
import re

import pytest

from pulsewire.llm import near_duplicates as n
from pulsewire.llm.components import connected_components


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def expected(rows, length, percent):
    sets = {i: shingles(t, length) for i, t in rows}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    shared = {}
    for held in holders.values():
        for k, a in enumerate(held):
            for b in held[:k]:
                shared[b, a] = shared.get((b, a), 0) + 1
    links = [p for p, c in shared.items() if 100 * c >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - c)]
    label = smallest_reachable(sets, links)
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def answer(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_groups_equal_brute_force(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for size in [1, 2, 3, 4, 9, 12, 40, 200, 200, 900]:  # families of ever more edited copies
        base = r.choices(words, k=size)
        for edits in [0, 0, 1, 1, 1, 2, 3, 5, 8, 13]:
            copy = list(base)
            for _ in range(edits * size // 100 + (edits > 0)):
                copy[r.randrange(size)] = r.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[50].upper().replace(" ", "\t\r\n"), "x" * 100_000, " ".join(r.choices(words, k=50_000))]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    frame = spark.createDataFrame([(i, t, 1, i) for i, t in rows], "doc_id long, text string, node int, component_id int").repartition(3)
    assert answer(n.near_duplicates(frame, 3, 85)) == expected(rows, 3, 85)


def test_one_large_group_of_near_copies(spark):
    r = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(r.choice([1, 3, 6, 12])):
            copy[r.randrange(300)] = f"x{r.random()}"
        rows.append((i, " ".join(copy)))
    assert answer(n.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows, 5, 80)


def test_one_link_among_many_texts_on_a_template(spark):
    template = [f"w{i}" for i in range(92)]
    r = random.Random(0)
    rows = [(i, " ".join(template + [f"x{r.random()}" for _ in range(10)])) for i in range(400)]
    a, b = r.sample(range(400), 2)
    rows[b] = (b, " ".join(rows[a][1].split()[:95] + [f"x{r.random()}" for _ in range(7)]))
    want = expected(rows, 3, 85)
    assert sum(not kept for _, _, kept in want.values()) == 1
    assert answer(n.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)) == want


def test_a_nul_character_is_part_of_a_word(spark):
    frame = spark.createDataFrame([(1, "a\0b c d"), (2, "a b c d")], "doc_id long, text string")
    assert answer(n.near_duplicates(frame, 3, 85)) == {1: (1, 1, True), 2: (2, 2, True)}


def test_repeated_ids_and_no_rows(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (4, "e f g h"), (7, "e f g h"), (None, "a b c d")]
    got = sorted(map(tuple, n.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()), key=str)
    assert got == [(4, 2, 4, True)] * 3 + [(7, 2, 4, False), (None, 2, 4, False)]
    assert n.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dropping_keeps_one_of_each_group(spark):
    rows = [(4, "a b c d", 1), (4, "a b c d", 1), (6, "A b c d", 2), (7, "e f g h", 3), (8, None, 4), (None, "a b c d", 5)]
    got = n.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


def test_components(spark):
    r = random.Random(7)
    links = [(i, i + 1) for i in range(300, 0, -1)] + [(1000, i) for i in range(1001, 1200)] + [(r.randrange(2000, 2400), r.randrange(2000, 2400)) for _ in range(200)] + [(5, 5), (5000, 5000)]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reachable({i for link in links for i in link}, links)


@pytest.mark.parametrize("size", ["sf0.01"])
def test_query_over_tables(spark, data_root, size):
    rows = [tuple(x) for x in spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()]
    assert answer(n.document_groups(spark, f"{data_root}/{size}")) == expected(rows, 3, 85)
