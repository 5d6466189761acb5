"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowwatch.llm.byte_pairs import token_counts
from rowwatch.llm.components import connected_components
from rowwatch.llm.decontamination import benchmark_leaks, common_subsequence
from rowwatch.llm.differencing import difference, members
from rowwatch.llm.domain_scores import cross_entropy_difference
from rowwatch.llm.fingerprints import containment, distinct_shingles, edited_fingerprints, merge, resemblance
from rowwatch.llm.main_text import main_texts, page_blocks
from rowwatch.llm import decontamination, domain_scores, packing, toxicity, words
from rowwatch.llm import near_duplicates as near
from rowwatch.llm.near_duplicates import near_duplicates
from rowwatch.llm.packing import fill_sequences, pack_documents
from rowwatch.llm.queries import word_tokenizer
from rowwatch.llm.repeated_passages import remove_repeated_passages
from rowwatch.llm.sharding import balanced_shards
from rowwatch.llm.toxicity import fit_classifier, toxicity_scores
from rowwatch.llm.words import byte_slices

SCHEMA = "doc_id long, text string, bytes long, key string"  # two columns with names that operators use themselves


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=200)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "One TWO", 6: "the " * 300, 7: "the " * 120}
    for i in range(8, 40):
        text = rng.choices(words, k=rng.randint(3, 300))
        if i % 3 == 0:  # an edited copy
            text = [w if rng.random() > 0.01 * (i % 4) else "edited" for w in base]
        if i % 4 == 0:  # a passage of another document
            text[10:10] = base[20:90]
        texts[i] = " ".join(text)
    texts[40] = texts[9]
    texts[41] = " ".join(rng.choices(words, k=30_000))
    texts[42] = "é𝒳 don't <|endoftext|> ÀÉ i̇ " * 3
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], SCHEMA).repartition(3).transform(lambda d: d.cache())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None, lower: bool = True) -> set:
    words = ((text or "").lower() if lower else (text or "")).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(documents, texts, empty):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and part[b] > part[a]:
                    part[b], changed = part[a], True
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == part
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())
    assert near_duplicates(empty).count() == 0


def components_by_hand(rows, percent=85):
    sets = [shingle_set(text) for _, text in rows]
    part = [i for i, _ in rows]
    for _ in rows:
        before = list(part)
        for a, (i, _) in enumerate(rows):
            for b, (j, _) in enumerate(rows):
                both = len(sets[a] & sets[b])
                if part[a] != part[b] and (i == j or both and 100 * both >= percent * len(sets[a] | sets[b])):
                    part[a] = part[b] = min(part[a], part[b])
        if part == before:
            break
    return part


def test_near_copies_in_chunks(spark, monkeypatch):
    """Groups far larger than a task's share: near copies, chains of edits, and strangers with much in common."""
    monkeypatch.setattr(near, "BUCKET_ROWS", 6)
    monkeypatch.setattr(near, "CHUNK_SHINGLES", 700)
    rng = random.Random(8)
    base = [f"w{rng.randrange(500)}" for _ in range(100)]
    rows, chained = [], list(base)
    for i in range(90):
        words = list(base)
        if i % 3 == 1:  # a chain: each text is near the one before, its ends are far apart
            chained[i] = f"x{i}"
            words = list(chained)
        elif i % 3 == 2:
            for at in rng.sample(range(100), i % 5):
                words[at] = f"y{i}"
        rows.append((rng.randrange(10**6), " ".join(words)))
    want = dict(zip([i for i, _ in rows], components_by_hand(rows), strict=True))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want
    assert 1 < len(set(want.values())) < 60


def test_work_on_near_copies_grows_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(near, "BUCKET_ROWS", 50)
    monkeypatch.setattr(near, "CHUNK_SHINGLES", 5000)
    sent = {}
    real = near._by_task

    for size in (300, 1200):
        counted = []
        monkeypatch.setattr(near, "_by_task", lambda rows, counted=counted: counted.append(rows.count()) or real(rows))
        rows = [(i, " ".join(f"w{k}" for k in range(100)) + f" end{i}") for i in range(size)]
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.where("component_id <> 0").isEmpty()
        sent[size] = sum(counted)
    assert sent[1200] < 5 * sent[300]


def test_several_texts_of_one_id(spark):
    text = {n: " ".join(f"{n}{i}" for i in range(60)) for n in "abc"}
    rows = [(5, text["a"]), (5, text["b"]), (7, text["a"] + " x"), (8, text["b"] + " x"), (9, text["c"]), (1, text["c"]), (9, text["a"])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(i, 1) for i in sorted(i for i, _ in rows)]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 40)] + [(5, 3), (7, 5), (2, 2)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 20 for i in range(20, 41)} | {3: 3, 5: 3, 7: 3}


def test_repeated_passages(documents, texts, empty):
    first: dict[tuple, int] = {}
    expected = {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        cover = np.zeros(len(words), bool)
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            if first.setdefault(window, i) < i:
                cover[at : at + 50] = True
        expected[i] = (len(words), int(cover.sum()), " ".join(w for w, c in zip(words, cover, strict=True) if not c))
    rows = remove_repeated_passages(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows} == expected
    assert remove_repeated_passages(empty).count() == 0


def test_passages_of_odd_rows(spark):
    """An id with two texts, equal rows of one id, and columns named like what the operator uses inside."""
    text = {n: " ".join(f"{n}{i}" for i in range(80)) for n in "abc"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (3, text["b"] + " x"), (4, text["c"]), (4, text["c"]), (5, "y " + text["c"])]
    made = spark.createDataFrame([(*row, "s", 1, 2) for row in rows], "doc_id long, text string, copy string, starts int, doc_ids int")
    found = remove_repeated_passages(made).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["copy"], r["starts"]) for r in found) == sorted(
        (i, len(t.split()), 80 if i == 5 else 0, "s", 1) for i, t in rows)


def test_pairs_are_the_same_for_one_block_and_several(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(25))) for i in range(12)]
    rows = [(i % 9 if i % 5 else None, f"before {text} after") for i, text in items] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = []
    for at_once in (4000, 5):
        monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", at_once)
        found.append(sorted(((r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents, benchmark).collect()), key=repr))
    assert found[0] == found[1] == sorted({(i, item) for (i, _), (item, _) in zip(rows, items, strict=False)}, key=repr)


def test_shards(documents, texts, empty):
    rows = balanced_shards(documents, 4).collect()
    sums, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert shard_of.setdefault(r["text_crc32"], r["shard"]) == r["shard"]
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(empty).count() == 0


def test_differencing_is_close():
    rng = random.Random(1)
    sizes = [rng.randint(1, 1000) for _ in range(500)]
    slots = difference([[(n, i)] for i, n in enumerate(sizes)], 7)
    assert sorted(i for _, m in slots for i in members(m)) == list(range(500))
    assert all(sum(sizes[i] for i in members(m)) == n for n, m in slots)
    assert slots[0][0] - slots[-1][0] <= 20


def test_token_counts_and_packing(documents, texts, empty):
    definition = word_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(documents, definition).collect()}
    assert counted == {i: (len((t or "").encode()), len(ids[i])) for i, t in texts.items()}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(documents, definition, with_ids=True).collect():
        part = np.array(r["ids"], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and len(part) == r["length"]
        pieces[r["doc_id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for i, own in ids.items():
        assert [x for at in sorted(pieces[i]) for x in pieces[i][at]] == [*own, 1]
    for parts in sequences.values():
        assert sorted(parts) == [sum(n for a, n in parts.items() if a < at) for at in sorted(parts)]
        assert sum(parts.values()) <= 2048
    assert token_counts(empty, definition).count() == pack_documents(empty, definition).count() == 0


def test_words_are_encoded_once_whatever_marks_follow():
    encoder = packing.Encoder(word_tokenizer())
    encoder.encode(pa.array(["Stone stone, STONE; (stone)", "stone*** stone!!"]))
    assert sorted(encoder.known) == ["", "!!", "(stone)", "***", ",", ";", "stone"]


def test_token_ids_of_odd_words():
    """Made-up strings: marks, special strings, capitals with unusual small letters, and many kinds of white space."""
    rng = random.Random(4)
    letters = "aAbZ,.'!st\u0301\u00e9\u03a3\u03c3\u0130\u00df\u01c5\u212b \n\t\xa0\x1c\x85\u200b1\u00bd\u4e2d<|>\u3000\u1112\u1161"
    texts = ["\u0130, \u0130", "\u039f\u03a3, \u03a3", "it's 's ,'s", "<|endoftext|>, <|ENDOFTEXT|> a<|endoftext|>.", "y" * 41 + ",", None, ""]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(word_tokenizer())
    expected = [x.ids for x in tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    encoder = packing.Encoder(word_tokenizer())
    for kind in (pa.string(), pa.large_string()):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts, kind))] == expected


def test_sequences_waste_less_than_one():
    lengths = [random.Random(i).randint(1, 5000) for i in range(300)]
    made = fill_sequences(lengths, 2048)
    assert sum(n for s in made for _, _, n in s) == sum(lengths)
    assert len(made) == -(-sum(lengths) // 2048)


def test_fingerprints(documents, texts, empty):
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r for r in edited_fingerprints(documents).collect()}
    for at, i in enumerate(order):
        own, after = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + after[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, column in ((edited, "near_edited"), (after, "near_next")):
            a, b = shingle_set(own, False), shingle_set(other, False)
            assert found[i][column] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)
    a, b = found[9]["fingerprint"], found[41]["fingerprint"]
    both = merge(a, b)
    size = len(shingle_set(texts[9]) | shingle_set(texts[41]))
    assert distinct_shingles(both) == pytest.approx(size, rel=0.3)
    assert resemblance(a, found[40]["fingerprint"]) == 1 and containment(a, both) > 0.5
    assert edited_fingerprints(empty).count() == 0


def test_benchmark_leaks(spark, documents, texts, empty):
    rng = random.Random(5)
    items = {i: [f"q{rng.randint(0, 500)}" for _ in range(30)] for i in range(12)}
    fill = lambda n: [f"f{rng.randint(0, 900)}" for _ in range(n)]
    rows = [(100 + i, " ".join(fill(40) + (w[:12] + ["so"] + w[13:]) + fill(60)).upper(), 1, "") for i, w in items.items()]
    clean = [(200 + i, " ".join(fill(150)), 1, "") for i in range(30)]
    table = documents.unionByName(spark.createDataFrame(rows + clean, SCHEMA))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(table, benchmark).collect()}
    assert found == {(100 + i, i) for i in items}
    assert benchmark_leaks(empty, benchmark).count() == benchmark_leaks(documents, benchmark.limit(0)).count() == 0
    assert common_subsequence([1, 2, 3, 4], [9, 1, 3, 2, 4]) == 3


def test_benchmark_leaks_in_many_documents(spark):
    rng = random.Random(6)
    items = {i: " ".join(f"q{i}x{j}" for j in range(20)) for i in range(5)}
    fill = lambda n: " ".join(f"f{rng.randint(0, 900)}" for _ in range(n))
    rows = [(i, f"{fill(40)} {items[0]} {fill(60)}" if i % 3 == 0 else fill(120), 1, "") for i in range(90)]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {(i, 0) for i in range(0, 90, 3)}


def test_paraphrases_without_most_of_the_answer(spark):
    """Items whose heaviest words are replaced: only the latent space finds these."""
    rng = random.Random(8)
    items = {i: [f"q{i}x{j}" if j % 8 == 0 else f"c{rng.randint(0, 400)}" for j in range(40)] for i in range(60)}
    fill = lambda n: [f"f{rng.randint(0, 900)}" for _ in range(n)]
    changed = {i: [f"z{i}" if w.startswith("q") and j else w for j, w in enumerate(words)] for i, words in items.items()}
    rows = [(i, " ".join(fill(50) + w + fill(70)), 1, "") for i, w in changed.items()]
    rows += [(100 + i, " ".join(fill(60) + rng.choices([f"c{k}" for k in range(400)], k=60)), 1, "") for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found <= {(i, i) for i in items} and len(found) >= 0.9 * len(items)


def test_items_of_one_template(spark):
    """Only the item that is named is found."""
    benchmark = spark.createDataFrame([(i, f"what is the capital of land{i}") for i in range(4_000)], "item_id long, text string")
    rows = [(i, f"tell me what is the capital of land{i} and the way to it " * 5, 1, "") for i in range(200)]
    found = benchmark_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(200)}


def test_short_benchmark_items_between_repeated_lines(spark):
    rng = random.Random(7)
    items = [[f"q{rng.randint(0, 20_000)}" for _ in range(15)] for _ in range(3_000)]
    lines = [" ".join(items[1_000 + i][:5] * 6) for i in range(40)]
    rows = [(i, f"{line} {' '.join(items[i])} {line}", 1, "") for i, line in enumerate(lines)]
    rows += [(100 + i, " ".join(f"f{rng.randint(0, 900)}" for _ in range(150)), 1, "") for i in range(200)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {(i, i) for i in range(40)}


def test_domain_scores(spark, documents, texts, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randint(0, 30)}" for _ in range(80)), i % 2, "") for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in cross_entropy_difference(table, table.where("bytes = 1")).collect()}
    assert max(s for i, s in scores.items() if i % 2) < min(s for i, s in scores.items() if not i % 2)
    odd = {r["doc_id"]: r["score"] for r in cross_entropy_difference(documents, empty).collect()}
    assert odd.keys() == texts.keys() and odd[1] == odd[2] == odd[3] == 0
    assert cross_entropy_difference(empty, documents).count() == 0
    repeated = spark.createDataFrame([(None, "a1 a2", 1, ""), (1, "a1 a2", 1, ""), (1, "a1 a2", 1, "")], SCHEMA)
    rows = cross_entropy_difference(repeated, repeated).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"] and len({r["score"] for r in rows}) == 1


def test_memory_of_earlier_batches_is_given_back(monkeypatch):
    calls = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: calls.append(1)))
    for batch in (["a b", None], ["c"]):
        assert [(row, end) for row, end, *_ in byte_slices(pa.array(batch))] == [(0, len(batch))]
    assert len(calls) == 2


def test_memory_is_given_back_after_the_last_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(words, "give_back", lambda: calls.append(1))
    rows = words.giving_back(iter)([1, 2])
    assert [next(rows), next(rows)] == [1, 2] and not calls
    assert list(rows) == [] and calls == [1]


def test_packing_remembers_few_words_between_tasks(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 2)
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    pack = packing._pack(word_tokenizer(), 8, True)
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["one two three", "two four, five"]})
    first, again = (pa.Table.from_batches(pack([batch])) for _ in range(2))
    assert first.equals(again)
    assert [len(x.known) for x in packing._encoders.values()] == [2]


def test_toxicity(spark, documents, texts, empty):
    rng = random.Random(4)
    insults = ["blockhead", "dunderhead", "nincompoop"]  # made up for the test, with neutral filler words
    def text(toxic: bool) -> str:
        words = [f"word{rng.randint(0, 300)}" for _ in range(60)]
        return " ".join(words[:30] + rng.choices(insults, k=3) * toxic + words[30:])
    rows = [(i, text(i % 4 == 0), 1, "") for i in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = fit_classifier(table, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(table, model).where("doc_id >= 400").collect()}
    assert sum((s >= 0.5) == (i % 4 == 0) for i, s in scores.items()) >= 190
    odd = {r["doc_id"]: r["score"] for r in toxicity_scores(documents, model).collect()}
    assert odd.keys() == texts.keys() and odd[1] == odd[2] == odd[3] and 0 <= odd[1] <= 1
    assert toxicity_scores(empty, fit_classifier(empty, labels.limit(0))).count() == 0


@pytest.mark.parametrize("shard_bytes", [toxicity.SHARD_BYTES, 100_000])
def test_toxicity_is_learnt_from_every_label(spark, monkeypatch, shard_bytes):
    """What only the last of many labelled documents teach, in whatever order, counts as well."""
    monkeypatch.setattr(toxicity, "SHARD_BYTES", shard_bytes)
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    ids = [r[0] for r in spark.range(5_000).orderBy(F.xxhash64("id")).collect()]
    toxic = set(ids[-800:])
    # Made-up texts and a made-up insult.
    rows = [(i, " ".join(rng.choices(words, k=10) + ["zorgle"] * (i in toxic) + rng.choices(words, k=5))) for i in ids]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int")
    scored = toxicity_scores(table, fit_classifier(table, labels)).where("score >= 0.5")
    found = {r["doc_id"] for r in scored.collect()}
    assert len(found & toxic) >= 790 and len(found - toxic) <= 10


def test_toxicity_shards_send_the_words_they_moved(spark, monkeypatch):
    """What is added up in a pass grows with the texts, however many shards they are dealt into."""
    sums, sizes = toxicity._sums, []

    def measured(sent, *rest):
        sizes.extend(r["size"] for r in sent.groupBy("shard").agg(F.sum(F.octet_length("numbers")).alias("size")).collect())
        return sums(sent, *rest)

    monkeypatch.setattr(toxicity, "_sums", measured)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 1_000)
    table = spark.createDataFrame([(i, f"some words and number{i % 9}") for i in range(200)], "doc_id long, text string")
    fit_classifier(table, table.selectExpr("doc_id", "int(doc_id % 9 = 0) AS toxic"))
    assert len(sizes) > 10 and max(sizes) < 20_000


def test_main_texts(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head><body>
      <nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
      <p><b>First &eacute;&nbsp; line<br><p>Second
      line</p><form><input>Send</form><div class="comments"><p>Nice</p></div><div class="lead">Body {n}</div>
      <div class="boxed">Same on all pages</div></article><aside>Ad</aside><footer>&copy; x</footer>"""
    rows = [(i, f"http://a.example/{i}", page.replace("{n}", str(i))) for i in range(12)] + [(20, None, None), (21, "x", "plain <i>text")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A & B\nFirst é line\nSecond line\nBody 3"
    assert found[20] == "" and found[21] == "plain text"


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><p>{}</p></body>",
    "<article class='post comments-open'><p>{}</p><div class='comments'>Nice</div></article>",
    "<body><form id='page'><div class='ad'>Buy</div><p>{}</p></form></body>",
    "<div class='has-sidebar'><article><p>{}</p></article></div><div class='comments'>Nice</div>",
    "<p>{}</p><div class='related'><article>Other</article></div><form>Send</form>",
])
def test_names_of_frames_do_not_remove_the_page(page):
    text = "The whole text of the page."
    assert [b[1] for b in page_blocks(page.format(text))] == [text]


PAGES = "page_id long, url string, html string"


def test_copies_of_a_page_are_not_template_text(spark):
    page = lambda name: "<div class='post'>" + "".join(f"<div>{name} {i}</div>" for i in range(10)) + "</div>"
    rows = [(i, f"http://b.example/{i}", page("copy" if i < 400 else f"own {i}")) for i in range(420)]
    rows += [(i, f"http://c.example/{i}", page("copy")) for i in range(500, 600)]
    found = main_texts(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == 520 and all(r["text"].count("\n") == 9 for r in found)


def test_plain_text_that_a_site_repeats_goes(spark):
    page = "<body><ul><li>Home<li>News</ul><p>Notice to all</p><p>Own {0}</p><p>More {0}</p></body>"
    rows = [(i, f"http://d.example/{i}", page.format(i)) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Own {i}\nMore {i}" for i in range(20)}


def test_losses_equal_a_direct_computation(documents, texts, monkeypatch):
    monkeypatch.setattr(domain_scores, "RANGE_WORDS", 5_000)  # several ranges of hashes
    chosen = {i for i in texts if i % 3 == 0}
    split = {i: (t or "").translate({c: c + 32 for c in range(65, 91)}).split() for i, t in texts.items()}
    pairs_of = {i: list(zip([None, *words], words, strict=False)) for i, words in split.items()}
    everywhere = Counter(pair for pairs in pairs_of.values() for pair in pairs)
    vocabulary = 1 + len({w for words in split.values() for w in words})  # the beginning of a text counts as one

    def losses(ids) -> dict[int, float]:
        pairs = Counter(pair for i in ids for pair in pairs_of[i])
        words, before = Counter(), Counter()
        for (first, second), n in pairs.items():
            words[second] += n
            before[first] += n
        taken = Counter()
        for (first, _), n in ((pair, n) for pair, n in pairs.items() if everywhere[pair] >= 2):
            taken[first] += n - 0.7
        found = {}
        for i, own in pairs_of.items():
            each = []
            for first, second in own:
                times = max(before[first], 1)
                kept = max(pairs[first, second] - 0.7, 0) if everywhere[first, second] >= 2 else 0
                alone = (words[second] + 0.5) / (words.total() + 0.5 * vocabulary)
                each.append(-math.log(kept / times + min(max(1 - taken[first] / times, 1e-6), 1) * alone))
            found[i] = sum(each) / max(len(each), 1)
        return found

    background, target = losses(texts), losses(chosen)
    rows = cross_entropy_difference(documents, documents.where("doc_id % 3 = 0")).collect()
    assert {r["doc_id"]: r["target_loss"] for r in rows} == pytest.approx(target)
    assert {r["doc_id"]: r["background_loss"] for r in rows} == pytest.approx(background)


def test_domain_scores_know_rare_words(spark):
    common = " ".join(f"w{i}" for i in range(40_000))
    rows = [(i, common, 1, "") for i in range(3)] + [(10 + i, f"r{i % 2} s{i % 2}", i % 2, "") for i in range(4)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["score"] for r in cross_entropy_difference(table, table.where("doc_id IN (11, 13)")).collect()}
    assert found[11] == found[13] < found[10] == found[12]
    assert found[10] - found[11] > 3


def test_repeated_headings_stay_over_own_text(spark):
    """Made-up recipe pages without an article element: equal headings, menus and notices on every page."""
    rng = random.Random(4)
    some = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(12))
    rows, want = [], {}
    for i in range(20):
        title, items, method = some(), [some() for _ in range(3)], some()
        rows.append((i, f"http://cook.test/{i}", f"""<body><div class="top"><h2>Cook's corner</h2></div><div><h3>All recipes</h3><ul><li>Soups</li><li>Cakes</li></ul></div>
            <div class="page"><h1>{title}</h1><h2>Ingredients</h2><ul>{"".join(f"<li>{x}</li>" for x in items)}</ul><h2>Method</h2><p>{method}</p></div>
            <div class="end"><h2>Newsletter</h2><p>Write to us.</p></div></body>"""))
        want[i] = "\n".join([title, "Ingredients", *items, "Method", method])
    found = main_texts(spark.createDataFrame(rows, PAGES)).collect()
    assert {r["page_id"]: r["text"] for r in found} == want
