"""Token alignment against the public tokenizer libraries and a direct count. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from playerlens.llm import token_alignment
from playerlens.llm.byte_tokens import ByteTokenizer, read_ranks
from tests.llm.test_corpus import TEXTS


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _directly(texts):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=_file("piece_bpe_32k.model"))
    sizes = {i: len(token) for token, i in read_ranks(_file("byte_bpe_50k.tiktoken")).items()}
    groups, holders = {}, Counter()
    for key, text in texts.items():
        groups[key] = []
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelt = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if b"".join(spelt) != b" " + text.encode():
            continue
        ends_a, ends_b = np.cumsum([sizes[i] for i in a]), np.cumsum([len(p) for p in spelt])
        last = 0
        for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
            inside = lambda ids, ends: [i for i, e in zip(ids, ends, strict=True) if last < e <= end]
            groups[key].append((inside(a, ends_a), inside(b, ends_b)))
            last = end
        holders.update({(x, y) for own_a, own_b in groups[key] for x in own_a for y in own_b})
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    rows = set()
    for key, own in groups.items():
        links = [(x, y) for a, b in own for x in a for y in b]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        rows.add((key, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                  sum(holders[link] == most[link[0]] for link in links), sum(holders[link] for link in links),
                  sha256(written.encode()).hexdigest() if own else ""))
    return rows


@pytest.mark.parametrize("small", [False, True], ids=["one block", "small blocks"])
def test_alignment_matches_a_direct_count(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 3)
        monkeypatch.setattr(token_alignment, "NAMES_AT_ONCE", 5)
    rng = random.Random(1)
    texts = {i: text for i, text in TEXTS.items() if len(text or "") < 5000} | {
        100: "plain English words, don't split them 12345 times!", 101: "<s> </s> <0x41> <|endoftext|> ▁ low line",
        102: "  two  spaces \n\n and\ttabs  ", 103: "ａｂｃ ﬁ é é", 104: "=" * 300, 105: "".join(rng.choices("abé日🙂 \n", k=300))}
    frame = spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], "doc_id long, text string, block int, pairs string")
    found = token_alignment.align_documents(frame.repartition(3), _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model"))
    assert {tuple(row) for row in found.collect()} == _directly(texts)
    assert token_alignment.align_documents(frame.limit(0), _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model")).collect() == []


def test_long_runs_of_white_space_keep_the_ids_of_the_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = ByteTokenizer(read_ranks(_file("byte_bpe_50k.tiktoken")))
    for run in (" " * 6000, "\n" * 6001, "\t \n 　" * 1500, "\x1c" * 6000):
        for text in (run, run + "word", "a" + run + "1" + run, run + "'s", " " + run + "\x1c x"):
            assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(own.encode(" " * 1_000_000 + "x")) == 1_000_000
