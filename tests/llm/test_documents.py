"""Corpus operators on small documents, against brute force and exact round trips."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helpers_llm import DOCS, documents, prose
from starloom.llm import (
    compact_windows,
    discriminant,
    multiset_hash,
    pattern_packing,
    piece_viterbi,
    robust_outliers,
    shingles,
    signature_tree,
    text_statistics,
)

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é ü ▁ \U0001f600 日本語", "a a a a a a a a a", "x" * 40_000, "tab\tand\x0bfeed\r\n"]


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(1)
    base = prose(rng, 120).split(" ")
    texts = [prose(rng, rng.randrange(1, 90)) for _ in range(60)] + [" ".join(base)] * 3
    for _ in range(40):
        edited = list(base)
        for _ in range(rng.randrange(1, 5)):
            edited[rng.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
    return texts + ODD_TEXTS


def word_set(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [512, 8])
def test_similar_documents_match_all_pairs(spark, near_copies, block, monkeypatch):
    monkeypatch.setattr(signature_tree, "BLOCK", block)
    monkeypatch.setattr(signature_tree, "LEAF", max(1, block // 8))
    sets = [word_set(text) for text in near_copies]
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = signature_tree.similarity_components(documents(spark, near_copies)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)
    }


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_keys_and_others_do_not(percent):
    rng = np.random.default_rng(5)

    def keys(shingles):
        return signature_tree.band_keys(np.sort(shingles), percent)

    for size in [10, 19, 20, 37, 100, 333, 5000]:
        for _ in range(100):
            own = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            gone = size * (100 - percent) // 100
            other = own[rng.permutation(len(own))[: len(own) - gone]]
            assert np.intersect1d(keys(own), keys(other)).size
    strangers = 0
    for _ in range(300):
        own, other = rng.integers(0, 2**63, (2, 300), dtype=np.uint64)
        other[:60] = own[:60]  # a shared passage
        strangers += np.intersect1d(keys(own), keys(other)).size > 0
    assert strangers < 10


def test_repeated_passage_is_found_and_cut_once(spark):
    rng = random.Random(2)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 80)} {passage} {prose(rng, 30)}" for _ in range(4)] + [prose(rng, 200)] + ODD_TEXTS
    docs = documents(spark, texts)
    found = compact_windows.repeated_passages(docs).collect()
    assert {(row["doc_id"], row["other_id"]) for row in found} == {(1, 0), (2, 0), (3, 0)}
    assert all(texts[row["doc_id"]].split(" ")[row["start"] : row["end"]] == passage.split(" ") for row in found)
    left = compact_windows.remove_repeats(docs)
    assert left.columns == docs.columns
    kept = {row["doc_id"]: row["text"] for row in left.collect()}
    assert [passage in kept[i] for i in range(4)] == [True, False, False, False]
    assert kept == {i: t.replace(f"{passage} ", "") if i in (1, 2, 3) else t for i, t in enumerate(texts)}


def test_documents_with_parts_do_not_hide_a_passage(spark):
    rng = random.Random(12)
    words = prose(rng, 60).split(" ")
    parts = [words[:48], words[12:], words[6:54], words[:45]]
    texts = [f"{prose(rng, 70)} {' '.join(part)} {prose(rng, 70)}" for part in [*parts, words, words]]
    found = {(row["doc_id"], row["other_id"], row["start"], row["end"]) for row in compact_windows.repeated_passages(documents(spark, texts)).collect()}
    assert (5, 4, 70, 130) in found


def test_repeated_phrases_do_not_end_a_passage(spark):
    rng = random.Random(11)
    phrase, refrain = prose(rng, 5), prose(rng, 8)
    twice = f"{prose(rng, 12)} {phrase} {prose(rng, 15)} {phrase} {prose(rng, 23)}"
    song = " ".join(f"{prose(rng, 32)} {refrain}" for _ in range(6))
    texts = [f"{prose(rng, 70)} {passage} {prose(rng, 70)}" for passage in (twice, song) for _ in range(2)]
    found = {(row["doc_id"], row["other_id"], row["start"], row["end"]) for row in compact_windows.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(1, 0, 70, 130), (3, 2, 70, 310)}


def test_a_match_with_many_edits_is_walked_once(monkeypatch):
    own = np.arange(20_000, dtype=np.uint32)
    other = own.copy()
    edits = np.arange(20, len(own), 20)
    other[edits] += 100_000  # too many for a passage, however long the match is
    calls = []
    equal_run = compact_windows.exact_run
    monkeypatch.setattr(compact_windows, "exact_run", lambda *sides: calls.append(1) or equal_run(*sides))
    monkeypatch.setattr(compact_windows, "similar", lambda *sides: False)
    places = np.arange(10, len(own), 20)
    assert compact_windows.similar_passages(own, other, np.stack([places, places], axis=1)) == []
    assert len(calls) < 5 * len(edits)


def test_compact_windows_cover_each_passage_once():
    numbers = np.random.default_rng(4).integers(0, 2**63, 90, dtype=np.uint64)
    windows = compact_windows.compact_windows(numbers, 10)
    for first, last in combinations(range(91), 2):
        if last - first >= 10:
            holders = [c for f, c, n in windows if f <= first <= c < last <= n]
            assert holders == [first + int(numbers[first:last].argmin())]


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD_TEXTS[:-1], "  two  spaces ", "<s> tag", "=-" * 50]
    codec = piece_viterbi.PieceCodec(spark, path)
    docs = documents(spark, texts)
    docs = docs.select("doc_id", "text", codec.encode(docs["text"]).alias("ids"))
    rows = docs.withColumn("back", codec.decode(docs["ids"])).collect()
    library = SentencePieceProcessor(model_file=path)
    for row in rows:
        assert row["ids"] == (None if row["text"] is None else library.encode(row["text"]))
        assert row["back"] == (row["text"] and row["text"].replace("▁", " "))


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(50)] + ODD_TEXTS
    texts += ["a\x1cd\x85e\xa0f ΑΣ İ don't 's''ll x12", "<|endoftext|>a <|ENDOFTEXT|> <|startoftext|>'s"]
    rows = pattern_packing.pack_documents(documents(spark, texts), path, capacity=64).collect()
    tokenizer, pieces, places = Tokenizer.from_file(path), {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [(n, s, len(ids[s : s + 64]), zlib.crc32(np.array(ids[s : s + 64], "<u4").tobytes())) for n, s in enumerate(range(0, len(ids), 64))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[i]) == cut
    for parts in places.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(places) <= 1.1 * sum(r["length"] for r in rows) / 64 + 1


def test_fingerprints_of_edits(spark):
    texts = [t or "" for t in ODD_TEXTS[1:]] + ["A b, c d.\nE f.", "E f.\nA b, c d.", "A b, c d.\nE g."]
    rows = {row["doc_id"]: row for row in multiset_hash.fingerprint_edits(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[i - 1]
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text)
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    last = len(texts) - 1
    assert rows[last - 1]["fingerprint"] == rows[last - 2]["fingerprint"] != rows[last]["fingerprint"]


def test_fingerprint_after_insertion_and_deletion(spark):
    frame = spark.createDataFrame([("a b.\nc d.", "c d.", "a b.")], "whole string, part string, rest string")
    for name in ("whole", "part", "rest"):
        frame = multiset_hash.with_fingerprint(frame, name, f"{name}_hash")
    added = multiset_hash.combine(frame["rest_hash"], frame["part_hash"])
    removed = multiset_hash.combine(frame["whole_hash"], frame["part_hash"], -1)
    row = frame.select(added == frame["whole_hash"], removed == frame["rest_hash"]).first()
    assert tuple(row) == (True, True)


def test_counts_of_a_text():
    text = "a b c a b c\nx # é\nx # é\n\n".encode()
    counted = dict(zip(text_statistics.COUNTS, text_statistics.count_text(text)))
    assert counted == dict(n_words=12, word_chars=12, n_symbols=2, n_lines=3, n_dup_lines=1, n_repeat_words=12, n_capitals=0)


def test_outliers_and_classifier_separate_junk(spark):
    rng = random.Random(6)
    clean = [prose(rng, 80) for _ in range(120)]
    junk = [prose(rng, 80).replace(" ", "## ").upper() for _ in range(12)]
    docs = documents(spark, [*clean, *junk, *ODD_TEXTS])
    judged = {row["doc_id"]: row for row in robust_outliers.judge_documents(docs).collect()}
    assert all(judged[i]["kept"] for i in range(120)) and not any(judged[i]["kept"] for i in range(120, len(judged)))
    assert robust_outliers.keep_ordinary(docs).columns == docs.columns
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 132, 2)] + [(1, None)], "doc_id long, quality int")
    kept = {row["doc_id"] for row in discriminant.keep_good(docs, labels, 0.3).collect()}
    assert set(range(120)) <= kept and not kept & set(range(120, 132))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        robust_outliers.judge_documents(none),
        discriminant.keep_good(none, labels, 0.3),
        signature_tree.keep_one_of_each(none),
        compact_windows.remove_repeats(none),
        pattern_packing.pack_documents(none, path),
        multiset_hash.fingerprint_edits(none),
    ):
        assert result.count() == 0


def test_word_ids_equal_the_tokenizers(monkeypatch):
    """Also for long words, which are forgotten by size, while words that recur are kept."""
    monkeypatch.setattr(pattern_packing, "REMEMBERED_BYTES", 50_000)
    tokenizer = pattern_packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with special strings, odd white space and combining characters.
    odd = "It'S <|endoftext|>x <|ENDOFTEXT|> Été, ΣΣ a b c\x1fd ((1,234)) 日本"
    texts = [odd, "", " \n", *(f"again {letter * 30_000}" for letter in "abcd"), odd]
    for text in texts:
        expected = np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert tokenizer.encode([text.encode()]) == [expected]
    assert b"again" in tokenizer.words
    assert b"a" * 30_000 not in tokenizer.words


def test_few_word_hashes_are_remembered():
    hashes = shingles.WordHashes()
    for start in range(0, 300_000, 1000):
        hashes.shingles(" ".join(map(str, range(start, start + 1000))).encode(), 5)
    assert len(hashes) <= 100_001
