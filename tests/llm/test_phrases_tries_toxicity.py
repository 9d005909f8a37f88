"""Phrases and prefix tries against brute force, and held-out accuracy of the toxicity scores, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import conversation_trie, phrase_mining, toxicity


def chatter(seed=3, count=300):
    """Made-up texts over few words, so that many phrases repeat; some rows are odd."""
    chance = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA", "été", "x", "delta", "the", "of"]
    rows = [(i, "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                        for _ in range(chance.randint(0, 60))), chance.choice(["en", "fr", None])) for i in range(count)]
    return rows + [(None, None, "en"), (count, "", "fr"), (count + 1, " ,. \n", None), (7, rows[7][1], rows[7][2]),
                   (count + 2, "new york " * 500, "en"), (count + 3, "dans la rue " * 30, "fr")]


def brute_phrases(rows, top):
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        ranked = []
        for phrase, a in count.items():
            longer = [b for other, b in count.items() if len(other) == 3 and b >= 10 and phrase in (other[:2], other[1:])]
            if len(phrase) == 1 or a < 10 or any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out |= {(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("top, shard", [(2000, 2_000_000), (5, 700)])
def test_phrases_equal_brute_force(spark, monkeypatch, top, shard):
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(*row, 1) for row in chatter()], "doc_id long, text string, lang string, word int")
    found = phrase_mining.mine_phrases(docs.repartition(3), top).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_phrases(chatter(), top)


def test_no_documents_give_no_phrases(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def talks(count=120):
    """Made-up conversations that share beginnings; some copies, ties, nulls and one long conversation."""
    chance = random.Random(9)
    rows = [(talk, turn, chance.choice(["user", None]), chance.choice(["hi there", "so  it is", "", None, "a b c"]))
            for talk in range(count) for turn in range(chance.randint(1, 4))]
    rows += [(500 + talk, turn, "user", "same text") for talk in range(40) for turn in (None, 1, 2)]
    return rows + [(900, turn, "user", f"turn {turn}") for turn in range(300)] + [(901, 1, "user", "b"), (901, 1, "user", "a")]


def brute_trie(rows, without_turns=()):
    turns = {conv: [] for conv in without_turns}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(step[2:] for step in sorted(steps)) for conv, steps in turns.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children.update(path[:-1] for path in members if path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return Counter((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                    leaves[path], saved[path], hashlib.sha256(
                        ",".join(str(conv) for conv in sorted(convs) if paths[conv] == path).encode()).hexdigest())
                   for path, convs in members.items())


@pytest.mark.parametrize("limit", [8, 100_000])
def test_trie_equals_brute_force(spark, limit):
    turns = spark.createDataFrame([(*row, 0) for row in talks()], "conv_id long, turn long, role string, text string, head int")
    more = spark.createDataFrame([(3,), (2000,), (2001,)], "conv_id long")
    found = conversation_trie.prefix_trie(turns.repartition(3), more, limit).collect()
    assert Counter(map(tuple, found)) == brute_trie(talks(), (2000, 2001))


def test_ids_of_a_crowded_end_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_BYTES", 100)
    rows = [(conv, 0, "user", "same") for conv in range(60)]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert Counter(map(tuple, found.collect())) == brute_trie(rows)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns).collect() == []


def insults(count=900):
    """Made-up texts: toxic if they hold an insult, or both of two words that are harmless alone."""
    chance, rows = random.Random(4), []
    plain = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(200)]
    for doc in range(count):
        words = chance.choices(plain, k=chance.randint(5, 120))
        kind = doc % 6
        words += {0: ["Dumbhead!"], 1: ["grottle", "snarf"], 2: ["grottle"], 3: ["snarf"]}.get(kind, [])
        chance.shuffle(words)
        rows.append((doc, " ".join(words), int(kind < 2)))
    return rows


def test_toxicity_learns_words_and_pairs(spark):
    rows = insults()
    labels = spark.createDataFrame([(doc, toxic) for doc, _, toxic in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    odd = [(None, None, 0), (5000, "", 0), (5001, "dumbhead " * 20_000, 1), (5001, "x", 0)]
    docs = spark.createDataFrame([(*row, "en") for row in rows + odd], "doc_id long, text string, score int, lang string")
    machine = toxicity.learn_machine(docs, labels)
    found = toxicity.score_documents(docs.repartition(3), machine).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in found)
    assert all(row.predicted == (row.score >= 0.7) for row in found)
    truth = {doc: toxic for doc, _, toxic in rows}
    unseen = [row for row in found if row.held_out and row.doc_id in truth]
    assert len(unseen) > 200 and sum(row.predicted == truth[row.doc_id] for row in unseen) > 0.97 * len(unseen)
    assert {row.predicted for row in found if row.doc_id in (None, 5000)} == {0}
    assert sorted(row.predicted for row in found if row.doc_id == 5001) == [0, 1]


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    machine = toxicity.learn_machine(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row.predicted for row in toxicity.score_documents(docs, machine).collect()] == [0]
    assert toxicity.score_documents(docs.limit(0), machine).collect() == []
