"""A unigram language model over the pieces of a SentencePiece vocabulary file.

A unigram file stores log probabilities.  A file of merges stores minus the rank of each
piece; ranks become log probabilities by Zipf's law.  Scores are rounded to multiples of
2**-20, so sums of any order are exact and equal paths are equal to the last bit.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import ahocorasick
import sentencepiece

#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
PIECES_FILE = "piece_bpe_32k.model"


class Unigram:
    """Pieces with their ids and scores, and an automaton that finds all of them in a text."""

    def __init__(self, model_file: str, ranks: bool = True):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if ranks:
            total = math.log(sum(1 / (2.7 - s) for s in scores.values()))
            scores = {i: -math.log(2.7 - s) - total for i, s in scores.items()}
        self.pieces = {i: model.id_to_piece(i) for i in ids}
        self.scores = {i: round(s * 2 ** 20) / 2 ** 20 for i, s in scores.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(model.is_byte(i) for i in ids) else None
        self.unknown_id = model.unk_id()
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.single = {self.pieces[i] for i in plain if len(self.pieces[i]) == 1}
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), self.scores[i], i))
        self.automaton.make_automaton()

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        out, raw = [], bytearray()
        for i in [*ids, None]:
            piece = self.pieces[i] if i is not None else ""
            if self.byte_ids and len(piece) == 6 and i == self.byte_ids[int(piece[3:5], 16) if piece.startswith("<0x") else 0]:
                raw.append(int(piece[3:5], 16))
                continue
            out.append(raw.decode("utf-8", "replace"))
            raw.clear()
            out.append(piece)
        return "".join(out).replace(SPACE, " ")[1:]


@lru_cache(maxsize=4)
def load(model_file: str, ranks: bool = True) -> Unigram:
    """One model per worker process and file."""
    return Unigram(model_file, ranks)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
