"""The text operators on small made-up rows, odd ones included, against brute force."""

import collections
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm import (chat_trees, decontamination, language_id, mixing, near_duplicates, quality, repeated_passages,
                          sharding, token_codes, vector_search)
from cartwise.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard string"
RNG = np.random.default_rng(1)


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def frame(spark, texts, sources=None):
    """Documents numbered from 0; the column shard clashes with an output."""
    return spark.createDataFrame([(i, t, (sources or {}).get(i, "a"), "x") for i, t in enumerate(texts)], DOCS)


# Language -----------------------------------------------------------------------------------

def test_gradients_match_finite_differences():
    network = language_id.ByteNetwork(["a", "b"], hidden=3)
    network.p = {k: v.astype("f8") for k, v in network.p.items()}
    codes, live, _ = language_id._spans(["abc", "zé", "q"])
    codes, live, truth = codes[:, :4], live[:, :4], np.array([0, 1, 1])
    _, gradient = network.gradients(codes, live, truth)
    for name, at in (("V", (2, 1)), ("b", (0,)), ("Ul", (1, 4)), ("Ur", (2, 7)), ("Wl", (98, 5)), ("Wr", (97, 1))):
        value = network.p[name][at]
        network.p[name][at] = value + 1e-3
        above = network.gradients(codes, live, truth)[0]
        network.p[name][at] = value - 1e-3
        below = network.gradients(codes, live, truth)[0]
        network.p[name][at] = value
        assert gradient[name][at] == pytest.approx((above - below) / 2e-3, abs=2e-4)


def test_texts_without_letters_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "\n\t", "en"), (2, "12 34", "fr"), (3, None, "en")], "doc_id long, text string, lang string")
    network = language_id.train_language_network(docs)
    assert {r["lang_pred"] for r in language_id.predict_language(docs, network).collect()} == {"und"}


def test_training_reads_words_from_all_over_a_text(spark):
    # Made-up texts that all open with the same long passage.
    rows = [(i, "same opening " * 500 + ("abcd bcda " if i % 2 else "wxyz xyzw ") * 800, "one" if i % 2 else "two") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict_language(docs, language_id.train_language_network(docs)).collect()
    assert all(r["lang_pred"] == ("one" if r["doc_id"] % 2 else "two") for r in found)


def test_documents_are_labelled_a_few_at_a_time(monkeypatch):
    class Docs:
        columns, schema = ["text"], None

        def mapInArrow(self, function, schema):
            return function

    sizes = []
    monkeypatch.setattr(language_id, "_label_texts",
                        lambda texts, labels: sizes.append(len(texts)) or (["a"] * len(texts), [1.0] * len(texts)))
    batch = pa.RecordBatch.from_pydict({"text": [f"w{i}" for i in range(5000)]})
    kept = language_id.with_known_language(Docs(), language_id.ByteNetwork(["a"]))(iter([batch]))
    assert pa.Table.from_batches(kept)["text"].to_pylist() == batch["text"].to_pylist()
    assert max(sizes) < 1000


def test_language_of_held_out_texts(spark):
    def text(kind, n=30):
        return " ".join("".join(RNG.choice(list(kind), 4)) for _ in range(n))

    rows = [(i, text("abcdé" if i % 2 else "wxyzñ"), "one" if i % 2 else "two") for i in range(120)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train_language_network(known.where("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, None), (501, "", None), (502, "12 !", None), (503, "abcd " * 300_000, None),
                                 (None, "wxyz", None)], known.schema)
    found = {r["doc_id"]: r for r in language_id.predict_language(known.union(odd), network).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[80:]]) > 0.95
    assert [found[i]["lang_pred"] for i in (500, 501, 502)] == ["und"] * 3
    assert (found[503]["lang_pred"], found[None]["lang_pred"]) == ("one", "two")
    assert language_id.with_known_language(known.union(odd), network).count() == 122


def test_no_labelled_text_leaves_all_undetermined(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    found = language_id.predict_language(docs, language_id.train_language_network(docs)).first()
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)


# Near duplicates ----------------------------------------------------------------------------

def weighted_jaccard(a, b):
    def shingles(text):
        own = text.lower().split()
        return collections.Counter(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4)))

    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_the_similarity():
    a, b = words(60) + " k" * 40, words(60, 20) + " k" * 25
    agree = []
    for i in range(60):
        texts = [t.replace("w", f"v{i}w").replace("k", f"k{i}") for t in (a, b)]
        slots = near_duplicates.signatures(*near_duplicates.shingle_counts(texts), 2)
        agree.append((slots[0] == slots[1]).mean())
    assert np.mean(agree) == pytest.approx(weighted_jaccard(a, b), abs=0.025)


def test_classes_equal_those_of_all_pairs(spark):
    texts = [words(100), words(100), words(98), words(90, 9), None, "", " ", "a b", "A  b", words(60, 500), words(60, 530)]
    texts += [words(100 + i, 1000) + f" end{i}" for i in range(12)] + ["k " * 300, "k " * 260, "k " * 100]
    parent = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if (a or "").strip() and (b or "").strip() and weighted_jaccard(a, b) >= 0.8:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    docs = frame(spark, texts)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(parent))
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(parent))
    assert near_duplicates.near_duplicate_classes(docs.where("false")).count() == 0


def test_bands_and_slots_follow_the_similarity():
    assert near_duplicates.band_slots(0.8) == 5
    for similarity in (0.5, 0.6, 0.7, 0.8, 0.9):
        size, least = near_duplicates.band_slots(similarity), near_duplicates.agreeing_slots(similarity)
        agree = RNG.random((200_000, near_duplicates.SLOTS)) < similarity
        bands = agree[:, :near_duplicates.SLOTS // size * size].reshape(len(agree), -1, size).all(axis=2).any(axis=1)
        assert (~bands).sum() <= 15 and (agree.sum(axis=1) < least).sum() <= 15
        assert least > 0.6 * similarity * near_duplicates.SLOTS


def test_less_similar_texts_are_found_on_request(spark):
    # Texts that share about 70 of 100 shingles.
    texts = [words(88, 100 * i) + " " + words(16, 50_000 + 100 * i + 50 * k) for i in range(40) for k in (0, 1)]
    found = near_duplicates.near_duplicate_classes(frame(spark, texts), similarity=0.6).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(80)}
    assert all(r["doc_id"] == r["class_id"] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect())


def test_texts_of_line_ends_all_stay(spark):
    docs = frame(spark, ["\n", "\n", "\t \r\n", " ", "", None, "a\n", "a\n"])
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = collections.defaultdict(set)
    for row in found:
        groups[row["component"]].add(row["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130))]


# Benchmarks ---------------------------------------------------------------------------------

def test_changed_questions_are_found(spark):
    # Made-up questions and documents.
    question = "If a train with Alice leaves at 9 and drives 120 km in 2 hours, how far does it go in 5 hours with Alice?"
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    changed = question.replace("Alice", "Robert").replace("120", "90").replace("km", "miles")
    texts = [f"{words(30)}. {question} {words(9)}", f"{words(30)}. {changed} {words(9)}", words(200), None, "",
             question.replace("with Alice?", "with Robert?").replace("2 hours", "3 days").replace("in 5 hours", "in 9 cents")]
    docs = frame(spark, texts)
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_items(docs.union(docs), items).collect()}
    assert {0, 1} <= set(found) <= {0, 1, 5}
    assert found[0]["changed_slots"] == 0 and found[1]["changed_slots"] >= 3
    kept = decontamination.without_benchmark_items(docs, items)
    assert {2, 3, 4} <= {r["doc_id"] for r in kept.collect()} and kept.columns == docs.columns


TOM = "Tom has 12 apples. Tom gives Anna 5 apples. How many apples does Tom have left?"


def leaks(spark, texts, items=(TOM,)):
    """Documents that hold each of the made-up items, by their numbers."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_items(frame(spark, texts), items).collect()}


def test_questions_are_found_whatever_their_case_and_punctuation(spark):
    # Made-up copies; in the last one another name opens the sentences.
    found = leaks(spark, [TOM.title(), TOM.upper(), TOM.replace(".", ""), TOM.replace("Tom", "Ben"), words(40)])
    assert {d for d, _ in found} == {0, 1, 2, 3}
    assert [found[i, 0]["changed_slots"] for i in range(4)] == [0, 0, 0, 1]


def test_a_question_next_to_its_variants_is_found(spark):
    # A made-up exercise sheet: the question and two copies with other numbers.
    sheet = [TOM, TOM.replace("12", "30").replace("5", "8"), TOM.replace("12", "41").replace("5", "17").replace("Anna", "Eve")]
    assert leaks(spark, [" ".join(sheet)])[0, 0]["changed_slots"] == 0


def test_half_a_passage_is_found(spark):
    assert set(leaks(spark, [words(20) + " and more", words(12) + " and more"], [words(60)])) == {(0, 0)}


def test_short_questions_are_found_word_for_word(spark):
    # Made-up questions without a window of eight words or of four plain ones.
    short = ["What is the capital of France?", "Add 12 kg, 5 kg, 7 kg, 9 kg and 3 kg.", "Who?"]
    texts = [f"{words(9)}: WHAT is the capital of France {words(9)}", f"{words(20)} {short[1]}", "Add 12 kg, 5 kg, 7 kg, 9 kg and 4 kg.",
             "What is the capital of Spain? Who?", "What is the capital", None]
    assert set(leaks(spark, texts, short)) == {(0, 0), (1, 1)}


def test_contaminated_rows_without_an_id_go_too(spark):
    docs = spark.createDataFrame([(None, f"{words(9)} {TOM}"), (None, words(30)), (1, TOM), (2, None), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, TOM)], "item_id long, text string")
    kept = decontamination.without_benchmark_items(docs, items).collect()
    assert {tuple(r) for r in kept} == {(None, words(30)), (2, None), (3, "")}


# Mixing and sharding --------------------------------------------------------------------------

def test_poisson_quantiles(spark):
    def exact(u, mean):
        k, p = 0, math.exp(-mean)
        total = p
        while u >= total:
            k += 1
            p *= mean / k
            total += p
        return k

    cases = [(u, m) for u in (0.0, 0.2, 0.5, 0.9, 0.9999) for m in (0.0, 0.3, 1.0, 7.5, 80.0)]
    rows = spark.createDataFrame(cases, "u double, mean double")
    found = rows.select("u", "mean", mixing.poisson_quantile(F.col("u"), F.col("mean")).alias("k")).collect()
    assert {(r["u"], r["mean"]): r["k"] for r in found} == {(u, m): exact(u, m) for u, m in cases}


def test_sources_meet_their_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                    F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"), F.lit(9).alias("copy"))
    odd = spark.createDataFrame([(None, None, None, 1)], docs.schema.simpleString()[7:-1].replace(":", " "))
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(3000, rel=0.1) and counts["small"] == pytest.approx(3000, rel=0.1)
    assert mixing.mix_sources(docs.union(odd), {"": 1}, epochs=0.01).where("source is not null").isEmpty()
    assert mixing.mix_sources(docs.where("false")).isEmpty()


def test_shards_fit_and_hold_every_row(spark):
    texts = ["x" * int(n) for n in RNG.integers(0, 400, 300)] + [None, "", "y" * 5000] + ["same " * 20] * 3
    docs = frame(spark, texts).union(spark.createDataFrame([(7, "again " * 30, None, "x")] * 200, DOCS))
    found = sharding.assign_shards(docs, max_bytes=3000).collect()
    assert len(found) == len(texts) + 200
    sizes = collections.Counter()
    for row in found:
        sizes[row["shard"]] += len(row["text"] or "")
    assert all(row["shard_bytes"] == sizes[row["shard"]] for row in found)
    assert [s for s in sizes.values() if s > 3000] == [5000]
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(docs.where("false")).isEmpty()


def test_one_long_text_does_not_deepen_the_directory(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x" * 50).alias("text"))
    large = spark.createDataFrame([(-1, "y" * 200_000), (-1, "y" * 200_000)], "doc_id long, text string")
    found = sharding.assign_shards(docs.union(large), max_bytes=10_000).groupBy("shard").agg(
        F.sum(F.length("text")).alias("bytes"), F.first("shard_bytes").alias("noted")).collect()
    assert sorted(r["bytes"] for r in found)[-3] <= 10_000 and all(r["bytes"] == r["noted"] for r in found)
    assert [r["bytes"] for r in found if r["bytes"] > 10_000] == [200_000] * 2
    assert max(len(r["shard"]) for r in found if r["bytes"] <= 10_000) <= 8


# Tokens ---------------------------------------------------------------------------------------

def test_levels_address_every_id():
    for ids in ([], [0], [255, 256], RNG.integers(0, 70_000, 3000), RNG.integers(0, 1 << 32, 700)):
        ids = np.array(ids, "u4")
        levels = token_codes.encode_levels(ids)
        assert (token_codes.decode_levels(levels) == ids).all()
        assert [token_codes.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    whole = Tokenizer.from_str(source)
    texts = ["It's 12 o'clock\n\tnow", None, "", "ΣΑΣ été é <|endoftext|>x", "long " * 3000, "a\x1cb", "x" * 5000]
    token_codes.write_token_files(frame(spark, texts), source, str(tmp_path / "ids"), end_id=2)
    start, found = 0, {r["doc_id"]: r for r in token_codes.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[i]["token_bytes"], "<u4").tolist() == ids
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    wanted = spark.createDataFrame([(0, 0), (4, 2999), (4, 3000), (4, 3001), (9, 0)], "doc_id long, offset long")
    picked = {(r["doc_id"], r["offset"]): r["token"] for r in token_codes.tokens_at(spark, str(tmp_path / "ids"), wanted).collect()}
    assert set(picked) == {(0, 0), (4, 2999), (4, 3000)} and picked[4, 3000] == 2


def test_encoder_remembers_only_words_that_recur():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    whole, encoder = Tokenizer.from_str(source), token_codes.WordEncoder(source)
    for texts in (["unseen1 often", "often unseen2"], ["unseen3 often unseen1", "", "unseen2 more more"], ["more often"]):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert set(encoder.rows) == {"often", "more"}


# Vectors ----------------------------------------------------------------------------------------

def test_neighbours_agree_with_all_cosines(spark):
    x = RNG.normal(size=(600, 16))
    x[5] = x[0]
    x[6] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (800, [0.0] * 16), (900, [float("nan")] + [1.0] * 15),
                                                              (1000, [1.0] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 100):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(found[q]))
    assert set(found) == set(range(0, 600, 100)) and hits >= 27
    assert found[0][:2] == [5, 6]
    few = vector_search.nearest_neighbours(vectors.where("vec_id in (0, 1, 700)"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in few.collect()] == [1]
    assert vector_search.nearest_neighbours(vectors.where("vec_id = 700"), F.lit(True)).isEmpty()


# Chat -------------------------------------------------------------------------------------------

def test_best_branch_of_a_reply_tree(spark):
    # Made-up messages: a tree with three leaves, one with a missing parent, and a circle.
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", "a <|im_end|> \\ b", 5.0), ("t", 3, 1, "assistant", "no", 1.0),
            ("t", 4, 2, "user", "more", None), ("t", 5, 4, "assistant", "end", 4.0), ("t", 6, 4, "assistant", "bad", -9.0),
            (None, 1, 99, None, None, 1.0), ("c", 1, 2, "user", "x", 1.0), ("c", 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")
    paths = collections.defaultdict(list)
    for r in chat_trees.best_paths(messages, branches=2).orderBy("position").collect():
        paths[r["tree"], r["path"]].append(r["message"])
    assert paths == {("t", 1): [1, 2, 4, 5], ("t", 2): [1, 3], (None, 1): [1]}
    text = {r["tree"]: r for r in chat_trees.format_paths(chat_trees.best_paths(messages), messages).collect()}
    assert chat_trees.parse_turns(text["t"]["text"]) == [
        ("user", "hi"), ("assistant", "a <|im_end|> \\ b"), ("user", "more"), ("assistant", "end")]
    spans = [text["t"]["text"][s["start"]:s["start"] + s["length"]] for s in text["t"]["loss"]]
    assert [chat_trees.unescape(s) for s in spans] == ["a <|im_end|> \\ b", "end"]


def test_a_long_chain_is_one_path(spark):
    turns = spark.range(300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    messages = chat_trees.as_reply_chains(turns.union(turns.where("turn = 5")))
    assert [r["message"] for r in chat_trees.best_paths(messages).orderBy("position").collect()] == list(range(1, 302))


def test_conversations_in_pieces_have_the_same_digests(spark, monkeypatch):
    # Made-up turns: a long conversation and one of a single turn.
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i} <|im_end|>") for i in range(9)] + [(2, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    messages = chat_trees.as_reply_chains(turns)
    paths = chat_trees.best_paths(messages)

    def digests():
        formatted = chat_trees.format_paths(paths, messages)
        found = chat_trees.conversation_digests(formatted).orderBy("tree").collect()
        return formatted.where("tree = 1").count(), found

    pieces, whole = digests()
    monkeypatch.setattr(chat_trees, "PIECE_CHARS", 100)
    more_pieces, cut = digests()
    assert pieces == 1 and more_pieces > 2
    assert cut == whole and [r["n_turns"] for r in whole] == [9, 1]


# Repeated passages --------------------------------------------------------------------------------

def test_every_repeated_byte_goes(spark):
    passage, unit = words(25, 7000), "ab" * 40
    texts = [words(40), f"x {passage} y", passage, f"é{passage[:49]}", f"{passage[10:70]}|{passage[30:120]}", None, "", unit, unit + "c",
             words(40), "z" * 49, "z" * 49]
    earlier, expected = {}, {}
    raw = [(t or "").encode() for t in texts]
    for i, b in enumerate(raw):
        for p in range(len(b) - 49):
            earlier.setdefault(b[p:p + 50], i)
    for i, b in enumerate(raw):
        gone = {q for p in range(len(b) - 49) if earlier[b[p:p + 50]] < i for q in range(p, p + 50)}
        expected[i] = bytes(x for p, x in enumerate(b) if p not in gone)
    docs = frame(spark, texts)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == expected
    assert repeated_passages.remove_repeated_passages(docs.where("false")).isEmpty()


# Quality --------------------------------------------------------------------------------------------

def test_common_grams_do_not_fill_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "COUNTED", 1)
    rng = np.random.default_rng(3)
    texts = ["".join(f"{rng.integers(1 << 60):020d} some words of every page " for _ in range(20)) for _ in range(200)]
    long = frame(spark, texts).select(F.col("doc_id").alias("id"), F.lit(0).alias("key"), F.encode("text", "utf-8").alias("text"))
    common = repeated_passages.common_grams(long)
    raw = "".join(texts).encode()

    def largest(common):
        return np.unique(repeated_passages._smallest_grams(raw, common), return_counts=True)[1].max()

    assert len(common) and largest(common) < largest(common[:0]) / 10
    docs = frame(spark, [*texts, texts[0]])
    left = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert left[200] == b"" and left[0] == texts[0].encode()


def test_sites_inform_the_quality_of_their_documents(spark):
    rows = []
    for i in range(400):
        good = i % 4 > 0 if i < 200 else i % 4 == 0
        text = f"{words(20, i)} {'fine' if good else 'awful'}" if i % 5 else words(20, i)
        rows.append((i, text, "up" if i < 200 else "down", int(good)))
    rows += [(900, None, "up", None), (901, "", None, None), (902, words(9, 5), None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, good int")
    found = quality.document_quality(table.drop("good"), table.select("doc_id", "good"), F.col("host"), F.lit(None)).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) and by_id[900]["quality"] == by_id[901]["quality"] == 0
    clear = [(by_id[i]["keep"], bool(good)) for i, _, _, good in rows[:400] if i % 5]
    assert np.mean([a == b for a, b in clear]) > 0.9
    assert by_id[1]["site_rate"] > by_id[201]["site_rate"]
