"""Packed sequences: exact tokens, no gap or overlap, and close to the fewest possible."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketlab.llm.packing import Encoder, pack, plan, sequences

DIR = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, piece string"
# Made-up texts with white space of every kind, control strings and long runs.
ODD = ["", "a", " a", "a ", "a  b", "a\n b", "a \nb", "a\n\nb c", "it's 's x's", "<|endoftext|> x", "a <|endoftext|>b<|endoftext|> c d", "é ü 12 3,4 !?", " x  y", "a　 b",
       "tab\tand space", "x" * 9000, "z " * 5000, " \n \n ", "don 't", "a\x0bb \x0c c", "\r\n q", "日本 語"]


def documents():
    random.seed(3)
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(100, None, None)]
    return rows + [(200 + i, " ".join(random.choice(["the", "wandering", "of", "Zq9"]) for _ in range(random.choice([5, 60, 300, 700]))), None)
                   for i in range(400)]


TOKENIZER = Tokenizer.from_file(os.path.join(DIR, "byte_bpe_50k.json"))


def reference_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def test_words_and_whole_texts_have_the_same_ids():
    encoder = Encoder(DIR, most_words=3)
    for text in ODD:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() + [2] == reference_ids(text), repr(text)


def test_every_token_has_one_place(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    placed = pack(docs, DIR)
    got = placed.collect()
    ids = {i: np.array(reference_ids(t), "<u4") for i, t, _ in rows}
    seen, used = {}, {}
    for r in got:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        seen.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, pieces in seen.items():
        pieces.sort()
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 1024 for p in pieces[1:])
        assert np.cumsum([0, *[p[2] for p in pieces]]).tolist() == [*[p[1] for p in pieces], len(ids[i])]
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert set(seen) == set(ids) and len(used) <= -(-sum(map(len, ids.values())) // 1024) + 2
    whole = {r.sequence_id: r.ids for r in sequences(docs, placed, DIR).collect()}
    for r in got:
        assert whole[r.sequence_id][r.offset:r.offset + r.length] == ids[r.doc_id][r.start:r.start + r.length].tolist()


def test_plan_uses_every_piece_once():
    random.seed(8)
    for capacity in (10, 64):
        for _ in range(60):
            counts = {random.randint(1, capacity): random.randint(1, 50) for _ in range(random.randint(1, 9))}
            used = {}
            for lengths, repeats in plan(counts, capacity):
                assert sum(lengths) <= capacity and repeats > 0
                for n in lengths:
                    used[n] = used.get(n, 0) + repeats
            assert used == counts


def test_two_pieces_replace_the_smallest():
    # Greedy filling takes 6 and 3 and leaves a gap of 1; 2 and 2 in place of 3 leave none.
    assert plan({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), DIR).count() == 0
