"""Tokenizers inside tasks, which encode each distinct piece of text only once.

A tokenizer that never joins characters across a gap encodes a text piece by piece.
Words repeat, so a worker keeps what it has encoded; it starts afresh when that is
more than ``most`` pieces, which bounds its memory and changes no result.
"""

import json
import os
from collections.abc import Callable, Iterable
from functools import cache
from itertools import count
from typing import Any, NamedTuple

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
#: How byte-level BPE cuts a text into words before it joins bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(NamedTuple):
    """Ids of each of several texts, and the bytes that each id stands for."""
    encode: Callable[[list[str]], list[list[int]]]
    spelled: list[bytes]


class Remembered:
    """Values of pieces, worked out together for those not yet known."""

    def __init__(self, work_out: Callable[[list], Iterable[Any]], most: int):
        self.work_out, self.most, self.known = work_out, most, {}

    def of(self, pieces: list) -> list:
        """The value of each piece, in order."""
        new = list(set(pieces).difference(self.known))
        if new:
            if self.known and len(self.known) + len(new) > self.most:
                self.known = {}
                return self.of(pieces)
            self.known.update(zip(new, self.work_out(new)))
        return list(map(self.known.__getitem__, pieces))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in the folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_level_bpe(path: str) -> Tokenizer:
    """A byte-level BPE from its JSON file, whose ids are also the ranks of its merges.

    Strings of special tokens are ordinary text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    # Printable Latin-1 characters stand for their own byte; the other bytes follow from 256 on.
    shown, spare = {*range(33, 127), *range(161, 173), *range(174, 256)}, count(256)
    byte_of = {chr(b if b in shown else next(spare)): b for b in range(256)}
    special = {t["content"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, entry)): i
             for entry, i in vocabulary["model"]["vocab"].items() if entry not in special}
    loaded = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: list(map(loaded.encode_ordinary, texts)), sorted(ranks, key=ranks.get))


@cache
def piece_bpe(path: str) -> Tokenizer:
    """A sentence-piece model that puts one space before a text; here texts begin with theirs."""
    import sentencepiece

    loaded = sentencepiece.SentencePieceProcessor(model_file=path)
    start = len(loaded.encode("x"))

    def spell(i: int) -> bytes:
        piece = loaded.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if loaded.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> list[list[int]]:
        # A letter in front takes the added space, so that the text's own first space counts as it stands.
        return [ids[start:] for ids in loaded.encode(["x" + t for t in texts], num_threads=1)]

    return Tokenizer(encode, [spell(i) for i in range(loaded.get_piece_size())])
