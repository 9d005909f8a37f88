"""Corpus operators against brute-force versions and the libraries, on small rows made up for these tests."""

import glob
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (license_scan, line_quality, passage_dedup, piece_codec, quality_trees, repeats,
                            shard_map, suffix_dedup, template_leaks, token_counts)
from ledgerline.llm.common import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = (1 << 63) - 1
SCHEMA = "doc_id long, text string, bucket int, entries string"  # the last two clash with names used inside


def odd_rows():
    chance = random.Random(5)
    base = " ".join("".join(chance.choices("abcdé", k=chance.randint(1, 6))) for _ in range(400))
    rows = [(1, base), (2, base[100:900]), (3, None), (4, ""), (None, base[:500]), (6, "ab " * 300), (7, base),
            (7, base), (8, " \n\t "), (9, "one two"), (10, base[:700] + " x " + base[701:1500]), (11, "é" * 400),
            (12, "tail " + base[500:620] + " <|endoftext|> end  \n"), (13, "long" * 9000)]
    return [(*row, 1, "x") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


def earlier(rows, units, window, join):
    """Per row: units, removed units and a digest of the rest, by a dictionary of all windows."""
    first, cut = {}, [(LAST if doc is None else doc, units(text or "")) for doc, text, *_ in rows]
    for doc, found in cut:
        for at in range(len(found) - window + 1):
            key = tuple(found[at:at + window])
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    out = []
    for (doc_id, *_), (doc, found) in zip(rows, cut):
        gone = [False] * len(found)
        for at in range(len(found) - window + 1):
            if first[tuple(found[at:at + window])] < (doc, at):
                gone[at:at + window] = [True] * window
        out.append((doc_id, len(found), sum(gone),
                    hashlib.sha256(join([u for u, g in zip(found, gone) if not g])).hexdigest()))
    return sorted(out, key=str)


def test_repeated_strings(docs):
    found = suffix_dedup.digest_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found), key=str) == earlier(odd_rows(), lambda t: t.encode(), 100, bytes)


def test_longest_previous_factors():
    chance, window = np.random.default_rng(3), 6
    for letters in (1, 2, 3):
        bodies = [chance.integers(0, letters, 25) for _ in range(3)]
        starts = np.concatenate([25 * body + np.arange(20) for body in range(3)])
        docs, places = np.repeat([4, 2, 2], 20), np.tile(np.arange(20), 3)  # two copies of one document
        units = np.concatenate(bodies[:2] + bodies[1:2]).astype(np.uint64)
        text = [tuple(units[at:at + window]) for at in starts]

        def shared(a, b):
            return next((n for n in range(window) if a[n] != b[n]), window)

        expected = [max((shared(text[i], text[j]) for j in range(60) if (docs[j], places[j]) < (docs[i], places[i])), default=0)
                    for i in range(60)]
        assert repeats.previous_factors(units, starts, docs, places, window).tolist() == expected


def test_search_for_repeated_strings_needs_little_memory():
    chance = np.random.default_rng(3)
    texts = [bytes(chance.integers(97, 123, 4000, dtype=np.uint8)).decode() for _ in range(1500)]
    ids = np.arange(len(texts))
    batch = pa.record_batch([pa.array(ids), pa.array(ids), pa.array(texts)], names=["doc", "version", "text"])
    tracemalloc.start()
    try:
        packed = list(repeats.find_stretches([batch], suffix_dedup._byte_units, 100, 32, 8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = repeats.unpacked_stretches(packed)
    windows = np.bincount(found["doc"], found["length"], len(texts))
    assert (windows == 4000 - 99).all()  # every window belongs to one stretch
    assert peak < 70e6
    assert sum(part.num_rows for part in packed) <= 8 * (len(found) // repeats.PACKED + 1)


def test_comparing_a_large_group_needs_little_memory():
    units = np.random.default_rng(4).integers(0, 50, 1_000_000).astype(np.uint64)
    tracemalloc.start()
    try:
        ranks = repeats.prefix_ranks(units, 100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [size for size, _ in ranks] == [1, 2, 4, 8, 16, 32, 64]
    assert (ranks[1][1] == np.unique(units * np.uint64(50) + np.r_[units[1:], 0].astype(np.uint64), return_inverse=True)[1]).all()
    assert peak < 8 * units.nbytes


def test_repeated_passages(docs):
    found = sorted(map(tuple, passage_dedup.digest_passages(docs).collect()), key=str)
    assert found == earlier(odd_rows(), WORD.findall, 20, lambda words: " ".join(words).encode())


def test_rows_without_id_are_cut_by_their_own_repeats(spark):
    # Made-up words: one row repeats document 1, two share a passage, the others repeat nothing.
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    shared = words("shared", 60)
    texts = [words("a", 400), words("b", 30), words("c", 300), f"{words('d', 50)} {shared}", f"{shared} {words('e', 90)}"]
    rows = [(1, texts[0]), *((None, text) for text in texts), (5, words("f", 80)), (5, words("g", 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = passage_dedup.digest_passages(docs).where("n_removed > 0").collect()
    assert sorted((row.n_words, row.n_removed) for row in found) in ([(110, 60), (400, 400)], [(150, 60), (400, 400)])
    kept = [row.text for row in suffix_dedup.remove_repeats(docs).collect()]
    assert {text for _, text in rows if "shared" not in text} <= set(kept) and len(kept) == len(rows) - 1
    assert sum("shared30 " in text for text in kept) == 1


def test_cut_texts_keep_whole_characters_and_all_columns(docs):
    kept = suffix_dedup.remove_repeats(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} >= {1, 3, 4, 8, 9, 10, 12}


def test_pieces_match_the_library(docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = []
    for doc, text, *_ in odd_rows():
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(model.decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, piece_codec.digest_documents(docs, path).collect()), key=str) == sorted(want, key=str)


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    want = []
    for doc, text, *_ in odd_rows():
        n = len(model.encode(text or "", add_special_tokens=False))
        want.append((doc, len((text or "").encode()), n, n > 512))
    assert sorted(map(tuple, token_counts.count_tokens(docs, path).collect()), key=str) == sorted(want, key=str)


def test_stored_results_pass_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("some text "), 400).alias("text"))
    found = [row.size for row in stored(texts.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) > 20e6 and max(found) < 6e6


def test_base_counts_and_verdicts(spark, docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (None, 1), (9, None)], "doc_id long, quality int")
    found = quality_trees.rate_documents(docs, quality_trees.learn_rules(docs, labels)).collect()
    want = []
    for doc, text, *_ in odd_rows():
        words = WORD.findall(text or "")
        fives = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if fives[tuple(words[i:i + 5])] > 1 for k in range(5)}
        want.append((doc, len(words), sum(map(len, words)), len(again)))
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in found), key=str) == sorted(want, key=str)
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_trees_obey_directions():
    chance = np.random.default_rng(1)
    x = chance.random((2000, 2))
    trees = quality_trees.fit_trees(x, (x[:, 0] + 0.3 * chance.random(2000) > 0.6).astype(float), [-1, 0])
    grid = np.stack([np.linspace(0, 1, 50), np.full(50, 0.5)], 1)
    assert (np.diff(trees.score(grid)) <= 1e-12).all()


def test_line_field_on_held_out_documents(spark, medium):
    found = line_quality.line_quality_query(spark, medium).where("held_out")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = found.join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.9 * len(rows)


def test_line_field_scores_odd_texts(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = line_quality.score_documents(docs, line_quality.learn_field(docs, labels)).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= row.score <= 1 for row in rows)


def test_changed_benchmark_question(spark):
    item = "Tom has 5 apples and gives 3 apples to his sister Anna, how many apples of the 5 has Tom left?"
    changed = item.replace("5", "9").replace("3", "4").replace("Anna", "Olga")
    docs = spark.createDataFrame([(1, f"well then. {changed}"), (2, f"well then. {changed.replace('the 9', 'the 8')}"),
                                  (3, None), (None, item), (5, "Tom has 5 apples.")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert {row.doc_id for row in template_leaks.find_leaks(docs, bench).collect()} == {1, None}
    assert {row.doc_id for row in template_leaks.without_leaks(docs, bench).collect()} == {2, 3, 5}


def test_short_items_and_items_full_of_values(spark):
    items = ["What is the capital of France?", "Add 12, 7, 30, 4, 18, 25 and 61, then 9 and 3.",
             "Order Anna, Boris, Clara, David, Emil, Frida, Georg and Hanna by age."]
    texts = [f"some words\n{items[0]} and more", f"Well. {items[1]}", f"Well. {items[2]}", "What is the capital of a firm?",
             "Add 1, 2, 33, 5, 19, 26 and 62, then 8 and 4.", "1 2 3 4 5 6 7 8 9 10 11 12 13 14", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string")
    found = template_leaks.find_leaks(docs, bench).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 0), (1, 1), (2, 2)]


def test_rows_without_id_leak_by_their_own_text(spark):
    item = "Which of the old wooden bridges over the quiet northern river was closed after the flood?"
    texts = [f"{'some words come before it. ' * 9}{item}", "A short clean text.", "Another clean text, " + "and more of it " * 9]
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert template_leaks.find_leaks(docs, bench).count() == 1
    assert {row.text for row in template_leaks.without_leaks(docs, bench).collect()} == set(texts[1:])


def test_leaks_are_found_without_moving_the_texts(spark, monkeypatch):
    # Made-up items and documents: exact and changed copies, inconsistent changes, repeated and empty rows.
    items = ["Tom has 5 apples and gives 3 apples to his sister Anna, how many apples of the 5 has Tom left?",
             "Which of the old wooden bridges over the quiet northern river was closed after the flood?",
             "What is the capital of France?", "Order Anna, Boris, Clara, David, Emil, Frida, Georg and Hanna by age."]
    changed = items[0].replace("5", "9").replace("Anna", "Olga")
    texts = [*items, f"Well. {changed} {items[1]}", changed.replace("the 9", "the 8"), f"So {items[2]} {items[3]}", None, "",
             items[3].replace("Anna", "Zoe")]
    docs = spark.createDataFrame([(i % 7 or None, text) for i, text in enumerate(texts + texts[:5])], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (8, ""), (9, None)], "item_id long, text string")
    names, stored = [], template_leaks.stored
    monkeypatch.setattr(template_leaks, "stored", lambda df, name: names.append(name) or stored(df, name))
    found = sorted(map(str, template_leaks.find_leaks(docs, bench).collect()))
    assert "matched-texts" not in names and len(found) > 8
    monkeypatch.setattr(template_leaks, "BROADCAST_WINDOWS", 0)  # as for a very large benchmark
    assert sorted(map(str, template_leaks.find_leaks(docs, bench).collect())) == found


def test_licences_are_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "text"), ("z.txt", None), (None, "x"),
        ("a/b/d.txt", "words\nLicensed under the Apache License, Version 2.0.")], "path string, text string")
    found = license_scan.scan_licenses(files, license_scan.license_templates(spark)).collect()
    assert {row.path: (row.license_id, row.license_from) for row in found} == {
        "a/LICENSE": ("MIT", "file"), "a/b/c.txt": ("MIT", "/a"), "z.txt": (None, None), None: (None, None),
        "a/b/d.txt": ("Apache-2.0", "file")}


def test_shards_are_even_and_move_little(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 97 AS int)) AS text")
    rows = shard_map.shard_documents(docs, 5, slots=256).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert len(rows) == 3000 and max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in range(5):
        places = sorted(row.slot for row in rows if row.shard == shard)
        assert places == list(range(len(places)))
    loads = shard_map.slot_loads(shard_map.sized_records(docs, 256))
    old = shard_map.assign_slots(loads, 5)
    new = {row.virtual_slot: row.shard for row in shard_map.assign_slots(loads, 6, old).collect()}
    moved = sum(new[row.virtual_slot] != row.shard for row in old.collect())
    assert 0 < moved < 0.35 * len(new)


def test_a_dotted_capital_does_not_shift_the_words_after_it(spark):
    item = "The river crossed 14 bridges before Marta counted 9 boats near the old mill at dawn"
    texts = ["\u0130STANBUL news today. " + item, "\u0130STANBUL news today, and no more than that."]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, leaked string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [row.doc_id for row in template_leaks.find_leaks(docs, benchmark).collect()] == [0]
    kept = template_leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and [row.doc_id for row in kept.collect()] == [1]


def test_too_long_strings_are_refused(docs):
    with pytest.raises(ValueError, match="at most 286 units"):
        suffix_dedup.remove_repeats(docs, 300)
