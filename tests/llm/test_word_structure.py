"""Spelling variants, periodic runs and SimHash classes on small made-up rows, odd ones included."""

import numpy as np
import xxhash

from cartwise.llm.jobs import digested_runs
from cartwise.llm.periodic_runs import collapse_runs, find_runs
from cartwise.llm.simhash import majority_bits, near_codes, simhash_classes
from cartwise.llm.spelling_variants import filter_groups, spelling_variants

RNG = np.random.default_rng(3)


# Periodic runs ------------------------------------------------------------------------------

def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            begin = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - begin >= max(12, 2 * q):
                found.setdefault((begin, at + q), q)
            at += 1
    return sorted((begin, end, q) for (begin, end), q in found.items())


def test_runs_equal_plain_search():
    for trial in range(150):
        texts = []
        for _ in range(RNG.integers(1, 6)):
            text = RNG.integers(0, RNG.choice([1, 2, 3, 40]), RNG.choice([0, 1, 12, 13, 90]))
            if len(text) > 12 and trial % 2:
                text = np.resize(text[:RNG.integers(1, len(text))], len(text))
            # The same text twice, so that symbols are shared between texts.
            texts += [text, text]
        sizes = np.array([len(t) for t in texts])
        expected = []
        for offset, text in zip(np.cumsum(sizes) - sizes, texts):
            expected += [(a + offset, b + offset, q) for a, b, q in plain_runs(text.tolist())]
        assert sorted(map(tuple, find_runs(np.concatenate(texts), sizes).tolist())) == sorted(expected)


def test_runs_of_the_thue_morse_word():
    # Such a word, in which no stretch occurs three times in a row, defeats simple hashes.
    word = np.array([i.bit_count() & 1 for i in range(2048)])
    assert list(map(tuple, find_runs(word, np.array([2048])).tolist())) == plain_runs(word.tolist())


def test_collapsed_texts(spark):
    rows = [(1, "x " + "a b\tc " * 5 + "y", 0), (2, None, 0), (3, " \n", 0), (4, "a " * 11, 0), (4, "a " * 12, 0),
            (None, "z " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["kept"])
                    for r in collapse_runs(docs).collect()))
    assert found == [(0, 50_000, [(0, 50_000, 1)], "z"), (1, 17, [(1, 15, 3)], "x a b c y"), (2, 0, [], ""), (3, 0, [], ""),
                     (4, 11, [], " ".join("a" * 11)), (4, 12, [(0, 12, 1)], "a")]
    digests = {r["doc_id"]: r for r in digested_runs(docs.where("doc_id < 4")).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 15, 3, 5000) and tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[2]["runs_sha256"] == digests[3]["collapsed_sha256"]
    assert collapse_runs(docs.limit(0)).collect() == []


# SimHash ------------------------------------------------------------------------------------

def test_majority_bits_of_long_and_empty_groups():
    sizes = np.array([0, 3, 150_000, 0, 1, 2])
    hashes = RNG.integers(0, 1 << 63, sizes.sum(), "u8") | np.uint64(1 << 63)
    bits = hashes[:, None] >> np.arange(64, dtype="u8") & np.uint64(1)
    expected = [sum(1 << k for k, n in enumerate(part.sum(axis=0).tolist()) if 2 * n > len(part))
                for part in np.split(bits, np.cumsum(sizes)[:-1])]
    assert majority_bits(hashes, sizes).tolist() == expected


def test_links_reach_what_plain_search_reaches(spark):
    # Loose codes, and a crowd around one of them that spans several leaves.
    centre = int(RNG.integers(1 << 62))
    crowd = {centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in RNG.integers(0, 63, (900, 3))}
    loose = [int(x) for x in RNG.integers(-(1 << 63), (1 << 63) - 1, 1500)]
    codes = sorted(crowd | set(loose) | {loose[0] ^ 3, loose[1] ^ 7, 0, -1})
    values = np.array(codes).view("u8")
    near = np.bitwise_count(values[:, None] ^ values) <= 2

    def classes(links):
        part = {c: c for c in codes}

        def top(c):
            while part[c] != c:
                c = part[c]
            return c

        for a, b in links:
            low, high = sorted((top(a), top(b)))
            part[high] = low
        return [top(c) for c in codes]

    links = [tuple(r) for r in near_codes(spark.createDataFrame([(c,) for c in codes], "code long"), 2).collect()]
    place = {c: i for i, c in enumerate(codes)}
    assert len(links) < len(codes) * 3
    assert classes(links) == classes((codes[a], codes[b]) for a, b in zip(*np.nonzero(near)))
    assert all(a in place and b in place for a, b in links)


def test_simhash_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "x"), (3, long.upper() + "\n", "x"), (9, long.replace("w7 ", "v "), "x"), (4, None, "x"), (2, "", "x"),
            (7, "One two", "x"), (7, "One two", "x"), (None, long, "x"), (8, "é", "x")]
    found = [(r["doc_id"], r["code"] & (1 << 64) - 1, r["component_id"])
             for r in simhash_classes(spark.createDataFrame(rows, "doc_id long, text string, code string")).collect()]
    where = {doc: (code, part) for doc, code, part in found}
    assert len(found) == len(rows)
    assert where[5][1] == where[3][1] == where[9][1] == where[None][1] == 3
    assert where[4] == where[2] == (0, 2)
    assert where[7] == (xxhash.xxh64_intdigest("one two", seed=42), 7)
    assert where[8] == (xxhash.xxh64_intdigest("é", seed=42), 8)
    assert simhash_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# Spelling variants --------------------------------------------------------------------------

def test_spellings_lead_to_the_common_word(spark):
    counts = {"harbour": 12, "harbor": 6, "harbo": 3, "harbors": 6, "Élève": 3, "élève": 7, "abcde": 4, "abcdf": 4,
              "hello": 2, "tiny": 50}
    text = " ".join(" ".join([w] * n) for w, n in counts.items())
    docs = spark.createDataFrame([(text.replace(" ", "1"),), (None,), ("",), ("HARBOUR, 日本 harbour's",)], "text string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "harbour": (None, "harbour", 14, 1, None), "harbor": ("harbour", "harbour", 6, 3, 14),
        "harbo": ("harbor", "harbour", 3, 1, 6), "harbors": (None, "harbors", 6, 1, None),
        "Élève": ("élève", "élève", 3, 1, 7), "élève": (None, "élève", 7, 1, None),
        "abcde": (None, "abcde", 4, 1, None), "abcdf": (None, "abcdf", 4, 1, None)}
    # Filters too small for the vocabulary only let more false edits pass.
    again = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, filter_bytes=16).collect()}
    assert again == found
    assert spelling_variants(docs.limit(0)).collect() == []


def test_filters_fit_their_group():
    groups = filter_groups({5: 10_000, 6: 100, 7: 90_000, 1_000_000: 1}, 8 * 4000)
    assert [list(g) for g in groups] == [[5, 6], [7], [1_000_000]]
    assert all(sum(g.values()) <= 4000 for g in groups)
