"""Corpus operators against brute-force versions, the tokenizer library and exact round trips.

The documents are made up for the tests: a seeded vocabulary, with copies, edited copies,
shared passages, nulls, empty and very long texts, repeated rows and columns with clashing names.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playerlens.llm import (html_text, near_dedup, order_minhash, packing, ppm, pseudonyms, quality_rules,
                            string_dedup, suffixes, window_dedup, word_bpe)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long, n_words long"


def _texts() -> dict[int, str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: prose(rng.randint(60, 160)) for i in range(1, 25)}
    passage = prose(70)
    texts |= {30: texts[3], 31: texts[3].upper(), 32: texts[5] + " one more", 33: "x " + texts[5],
              34: passage + "\n" + prose(40), 35: prose(30) + "\t" + passage, 36: passage, 37: None, 38: "", 39: " \n\t ",
              40: "two words", 41: "é ñ 日本 👩‍👩‍👧 don't <|endoftext|> \x0b 12.5", 42: "again " * 60, 43: prose(6000)}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host", len(t or ""), "k", 1, 2) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_quality_counts_match_a_direct_count(docs, nothing):
    for row in quality_rules.judge_documents(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = _words(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if _words(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.judge_documents(nothing).count() == 0


def test_documents_made_of_shared_lines_are_rejected_but_copies_stay(spark):
    rng = random.Random(3)
    own = lambda n: " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(n))
    menu = "home news sport weather video contact imprint privacy terms of use and all the rest of the menu"
    rows = [(i, own(60) + "\n" + menu) for i in range(30)] + [(100, own(3) + "\n" + menu)]
    rows += [(200 + i, "a copied text with quite a few words in it\nand a second line of the same text") for i in range(30)]
    kept = {row["doc_id"]: row["kept"] for row in quality_rules.judge_documents(
        spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")).collect()}
    assert not kept.pop(100) and all(kept.values())


def test_documents_with_little_own_text_count_each_and_near_copies_do_not(spark):
    rng = random.Random(5)
    own = lambda n: " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(n))
    footer = "\n".join(own(20) for _ in range(5))
    rows = [(i, own(8) + "\n" + footer) for i in range(60)]
    article = [own(60) for _ in range(4)]
    for i in range(100, 160):
        words = [line.split() for line in article]
        words[rng.randrange(4)][rng.randrange(60)] = own(1)
        rows.append((i, "\n".join(map(" ".join, words))))
    kept = {row["doc_id"]: row["kept"] for row in quality_rules.judge_documents(
        spark.createDataFrame([(i, t, "host") for i, t in rows], "doc_id long, text string, source string")).collect()}
    assert {i for i, stays in kept.items() if stays} == set(range(100, 160))


def test_lines_repeated_inside_documents_are_boilerplate_too(spark):
    rng = random.Random(6)
    own = lambda: " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(40))
    rows = [(i, "\n".join(("share this", own(), "share this", own(), "share this")), "host") for i in range(20)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row["n_boilerplate_chars"] for row in judged.collect()} == {3 * len("share this")}


@pytest.mark.parametrize("held_bytes", [1 << 20, 64], ids=["memory", "disk"])
def test_suffixes_match_a_direct_sort(monkeypatch, held_bytes):
    monkeypatch.setattr(suffixes.SuffixQueue.__init__, "__defaults__", (held_bytes,))
    rng, depth = random.Random(3), suffixes.DEPTH
    for kinds in (1, 2, 3, 20, 256) * 8:
        base = bytes(rng.choices(range(kinds), k=90))
        text = b"".join(rng.choice([base, base[:60], rng.randbytes(9)]) for _ in range(rng.randint(0, 7))) + suffixes.PADDING
        places, common = (np.concatenate(part) for part in zip(*suffixes.sorted_suffixes(np.frombuffer(text, np.uint8)), strict=True))
        assert sorted(places) == list(range(len(text)))
        for before, place, shared in zip(places, places[1:], common[1:], strict=False):
            if max(before, place) + depth <= len(text):
                first, second = text[before:before + depth], text[place:place + depth]
                assert first >= second and shared == len(os.path.commonprefix([first, second]))


@pytest.mark.parametrize(("rule", "remove_repeats"), [
    (window_dedup.WORDS, window_dedup.remove_repeats), (window_dedup.BYTES, string_dedup.remove_repeats)], ids=["words", "bytes"])
def test_repeats_match_a_direct_search(docs, nothing, rule, remove_repeats):
    seen: dict = {}
    got = {row["doc_id"]: row for row in remove_repeats(docs).collect()}
    for doc_id in sorted(TEXTS):
        units = _words(TEXTS[doc_id]) if rule.words else (TEXTS[doc_id] or "").encode()
        gone = bytearray(len(units))
        for i in range(len(units) - 49):
            if seen.setdefault(tuple(units[i:i + 50]), doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        left = [unit for unit, out in zip(units, gone, strict=True) if not out]
        kept = " ".join(left).encode() if rule.words else bytes(left)
        row = got[doc_id]
        assert (row["n_units"], row["n_removed"], row["n_spans"], row["digest"]) == (
            len(units), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest()), doc_id
    assert remove_repeats(nothing).count() == 0


def _near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    """By document: number of shingles, smallest document reachable, and whether it is that one; from all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if own == high else own for doc_id, own in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_match_all_pairs(docs, nothing):
    got = {row["doc_id"]: row for row in near_dedup.near_duplicates(docs).collect()}
    assert {i: (row["n_shingles"], row["component_id"], row["kept"]) for i, row in got.items()} == _near_duplicates(TEXTS)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_groups_of_more_and_less_edited_copies_match_all_pairs(spark):
    rng = random.Random(11)
    texts = {}
    for doc_id in range(150):
        words = [f"w{i}" for i in range(200)]
        for place in rng.sample(range(200), rng.randint(2, 14)):
            words[place] = f"edit{rng.randrange(10**6)}"
        texts[doc_id] = " ".join(words)
    wanted = _near_duplicates(texts)
    assert len({component for _, component, _ in wanted.values()}) > 5
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in found.collect()} == wanted


def test_parity_never_exceeds_the_difference():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size in (0, 1, 40, 900):
        one, other = near_dedup.parity(values[:2000]), near_dedup.parity(values[size:2000 + size])
        assert sum(int(bits).bit_count() for bits in (one ^ other).view(np.uint64)) <= 2 * size


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 1500).astype(np.uint64)
    for small in (10, 1000):
        left, right = values[:small], values[small // 5:small + small // 5]
        same = np.mean(near_dedup.sketch(left, 512) == near_dedup.sketch(right, 512))
        assert abs(same - 0.8 / 1.2) < 0.12


def test_pseudonyms_keep_formats_and_can_be_restored(spark):
    # Made-up personal data for the test.
    texts = ["pay 4111 1111 1111 1111 not 4111111111111112", "call +1 (743) 555-3824 or 212-555-0100", "from 152.143.123.131###",
             "born 2000-02-29, 31.12.1999, 12/31/2000, never 2023-02-30", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
             "ask ann.lee19@mail5.example.com", "no numbers", "", None]
    frame = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "id int, text string, n_values int")
    done = pseudonyms.pseudonymise_documents(frame, "key")
    rows = {row["id"]: row for row in done.collect()}
    assert [rows[i]["n_values"] for i in range(9)] == [1, 2, 1, 3, 1, 1, 0, 0, 0]
    card = [int(c) for c in re.sub(" ", "", rows[0]["text"][4:23])][::-1]
    assert sum(card[::2]) % 10 == -sum(sum(divmod(2 * c, 10)) for c in card[1::2]) % 10
    assert rows[0]["text"].endswith("not 4111111111111112") and rows[5]["text"].endswith("@mail5.example.com")
    back = done.select("id", pseudonyms.pseudonymise(F.col("text"), "key", back=True)["text"].alias("text"))
    assert {row["id"]: row["text"] for row in back.collect()} == dict(enumerate(texts))


def _pseudonyms(spark, texts: list[str]) -> list[tuple[str, int, str]]:
    """Text with pseudonyms, number of values, and the text restored from it."""
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    done = pseudonyms.pseudonymise_documents(frame, "key").withColumn(
        "back", pseudonyms.pseudonymise(F.col("text"), "key", back=True)["text"])
    return [(row["text"], row["n_values"], row["back"]) for row in done.orderBy("id").collect()]


def test_values_next_to_other_digits_are_replaced(spark):
    # Made-up personal data for the test.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 123", f"12 {card}", f"7 {card} 04 27", "4111111111111111 123", "212-555-0100 212-555-0199",
             f"212-555-0100 {card}", f"{card} {card}"]
    done = _pseudonyms(spark, texts)
    assert [n for _, n, _ in done] == [1, 1, 1, 1, 2, 2, 2] and [back for *_, back in done] == texts
    for text, (new, *_) in zip(texts, done, strict=True):
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text) and "1111 1111" not in new and "555-01" not in new
    assert done[0][0].endswith(" 123") and done[1][0].startswith("12 ")


def test_numbers_of_other_countries_are_replaced(spark):
    # Made-up personal data for the test.
    values = ["06 12 34 56 78", "+49 30 1234567", "+34 612 345 678", "+33 (0)6 12 34 56 78", "0171 123 4567", "(030) 1234567",
              "612 345 678", "91 234 56 78", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
              "NL91 ABNA 0417 1643 00"]
    texts = [f"see {value}, please" for value in values] + [
        "+34 612 345 678 212-555-0100", "0171 123 4567 0172 765 4321", "DE89 3704 0044 0532 0130 00 4111 1111 1111 1111",
        "DE88 3704 0044", "in 2024 or 1999, 12 of 345"]
    done = _pseudonyms(spark, texts)
    assert [(text, n) for text, (_, n, _) in zip(texts, done, strict=True)] == list(zip(
        texts, [1] * len(values) + [2, 2, 2, 0, 0], strict=True))
    assert [back for *_, back in done] == texts
    for text, (new, *_) in zip(texts, done, strict=True):
        assert re.sub("[0-9]", "0", re.sub("[A-Z]", "A", new)) == re.sub("[0-9]", "0", re.sub("[A-Z]", "A", text))
    for new, *_ in done[9:12]:
        account = new[4:-8].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_packing_fills_sequences_without_gaps(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    special = {"<|endoftext|>": 50256}
    pieces = packing.pack_documents(docs, ranks, special).collect()
    ends = collections.defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])):
        assert piece["offset"] == ends[piece["sequence_id"]]
        ends[piece["sequence_id"]] += piece["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2
    for doc_id, text in TEXTS.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((piece for piece in pieces if piece["doc_id"] == doc_id), key=lambda piece: piece["piece"])
        assert sum(piece["length"] for piece in own) == len(ids)
        for piece in own:
            cut = ids[piece["start"]:piece["start"] + piece["length"]]
            assert packing.crc32(cut.tobytes()) == piece["ids_crc32"]
    assert packing.pack_documents(nothing, ranks, special).count() == 0


def test_word_bpe_matches_the_library(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, "rb") as file:
        vocabulary = file.read()
    for row in word_bpe.round_trip_digests(docs, vocabulary, frequent_words=300).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()), row["doc_id"]
    assert word_bpe.round_trip_digests(nothing, vocabulary).count() == 0


def test_page_text_is_the_article():
    page = """<body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this page.</div>
      <div id="story"><h1>A &amp; B</h1><p>The first   paragraph of the story has a fair number of words.
      <p>The second one, left open, has about as many words as the first.<div class="comments"><p>Nice!</p></div></div>
      <script>var t = "</p>";</script><footer>&copy; 2024</footer>"""
    assert html_text.main_text(page) == (
        "A & B\nThe first paragraph of the story has a fair number of words.\n"
        "The second one, left open, has about as many words as the first.")
    assert html_text.main_text("") == "" and html_text.main_text("plain") == "plain"


def test_page_text_has_all_sections_of_an_uneven_article():
    long, short = ("The words of this paragraph go on for quite a while. " * n for n in (12, 2))
    page = f"""<body><div><a href="/">Home</a></div><div><h1>Heading</h1><div><p>{short}</p></div>
      <div><div><p>{long}</p></div></div><p>{short}</p></div></body>"""
    assert html_text.main_text(page) == "\n".join(("Heading", short.strip(), long.strip(), short.strip()))


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "has-banner", "ad-free", "text-widget", "widget social"])
def test_page_text_is_kept_in_containers_named_after_their_layout(name):
    story = "The words of this paragraph go on for quite a while."
    page = f"""<body><div class="sidebar">Other news</div><div class="{name}"><div class="widget"><article><p>{story}</p></article>
      </div><div class="comments"><p>{story * 9}</p></div></div><div class="ad">Buy now</div></body>"""
    assert html_text.main_text(page) == story
    assert html_text.main_text('<body><div class="ad">Buy now</div></body>') == ""
    assert html_text.main_text(f'<article><p>Short.</p></article><div class="sidebar">{story}</div>') == "Short."


@pytest.mark.parametrize("tag", ["nav", "header", "footer", "form", "aside"])
def test_omitted_elements_end_with_containers_left_open_inside(tag):
    story = "<p>The words of this paragraph go on for quite a while.</p>"
    assert html_text.main_text(f"<body><{tag}><div>Menu</{tag}><article>{story}</article></body>") == story[3:-4]
    assert html_text.main_text(f"<body><p><div>{story}</p></span>{story}</div></body>") == f"{story[3:-4]}\n{story[3:-4]}"


def test_context_model_sums_to_one_and_prefers_its_language(docs, nothing):
    texts = [b"abracadabra", b"abba"]
    codes, counts = np.unique(np.concatenate([ppm.gram_codes(text) for text in texts]), return_counts=True)
    pairs = np.bincount(codes & 0xFFFF, counts, 1 << 16)
    for context in {*(codes[:6] >> 8).tolist(), 0x78797A7A}:
        every = (context << 8) + np.arange(256)
        known = np.union1d(codes, every)
        seen = np.zeros(len(known))
        seen[np.searchsorted(known, codes)] = counts
        scores = ppm.gram_scores(known, seen, pairs)[np.searchsorted(known, every)]
        assert math.isclose(np.power(10, scores).sum(), 1, rel_tol=1e-9)
    rows = {row["doc_id"]: row for row in ppm.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    assert set(rows) == set(TEXTS) and rows[21]["held_out"] and not rows[22]["held_out"]
    assert rows[21]["score"] / len(TEXTS[21]) > math.log10(1 / 11)   # better than even odds over eleven characters
    assert rows[38]["n_tokens"] == 1 and ppm.score_documents(nothing, F.lit(True)).count() == 0


def test_blocks_are_bounded_whatever_the_ids_are(spark):
    ids = [*range(40), 1 << 60, *[None] * 40, *((3 << 33) + i for i in range(40))]
    texts = spark.createDataFrame([(i, "é" * 50) for i in ids], "doc_id long, text string").repartition(3)
    blocks = ppm.in_blocks(texts, 1000).groupBy("block").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()
    assert max(row["bytes"] for row in blocks) <= 1000 and sum(row["bytes"] for row in blocks) == 100 * len(ids)
    assert len(blocks) <= len(ids) / 10 + 3


def test_fingerprints_follow_edits_and_order(docs, nothing, spark):
    rows = {row["doc_id"]: row for row in order_minhash.compare_with_edits(docs).collect()}
    order = sorted(TEXTS, reverse=True)
    for place, doc_id in enumerate(order):
        text, following = TEXTS[doc_id] or "", TEXTS[order[(place + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3]["fingerprint"] == rows[30]["fingerprint"] and rows[10]["near_edited"] > rows[10]["near_next"]
    words = _words(TEXTS[4])
    turned = " ".join(words[len(words) // 2:] + words[:len(words) // 2])
    pair = spark.createDataFrame([(TEXTS[4], turned)], "a string, b string").select(
        order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b"))).alias("x"))
    assert 0.2 < pair.first()["x"] < 0.9
    assert order_minhash.compare_with_edits(nothing).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    left = docs.select(columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == columns, name
    ids = {row["doc_id"] for row in left.collect()}
    assert set(range(1, 25)) - {31} <= ids and not ids & {30, 31, 32, 33, 37, 38, 40, 42}
