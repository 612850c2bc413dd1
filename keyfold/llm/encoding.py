"""Token ids of many texts with a public vocabulary file, word by word."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

from keyfold.llm.textops import SPACE, Words, first_bytes, runs, utf8

YOUNG_WORDS = 400_000
LONGEST_KEPT = 64
# Words that a worker holds between tasks: about 40 MB.
WORDS_BETWEEN_TASKS = 200_000

# The rule by which the vocabulary splits normalised text, and the kinds of bytes it leads to.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BLANK, LETTER, DIGIT, MARK, ODD = range(5)


def _kinds() -> np.ndarray:
    """The kind of every byte.

    Letters are Latin ones, up to two bytes long.  Odd are apostrophes, which may start a short form, and
    bytes of characters that may need Unicode composition or have a lower case of several.
    """
    b = np.arange(256)
    out = np.where((b > 32) & (b < 127), MARK, ODD)
    out[SPACE] = BLANK
    out[48:58] = DIGIT
    out[65:91] = out[97:123] = out[0x80:0xC0] = out[0xC3:0xCA] = LETTER
    out[ord("'")] = ODD
    return out.astype(np.uint8)


KINDS = _kinds()


def units(data: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
    """Runs of letters, single digits and runs of marks, and which of them are whole words with an odd byte instead."""
    kind = KINDS[data]
    two = data[:-1].astype(np.uint16) << 8 | data[1:]
    # "<|" may start a special token; the others are the letter-like signs, I with a dot and what follows Latin letters.
    odd = np.isin(two, [0x3C7C, 0xC397, 0xC3B7, 0xC4B0]) | ((two >= 0xC990) & (two <= 0xC9BF))
    kind[:-1][odd] = ODD
    inside = kind != BLANK
    word = first_bytes(inside, at)
    first = word | (inside & (kind == DIGIT))
    first[1:] |= inside[1:] & (kind[1:] != kind[:-1])
    number = np.cumsum(word) - 1
    strange = np.zeros(int(word.sum()), bool)
    strange[number[kind == ODD]] = True
    if strange.any():
        first &= word | ~strange[number]
    found = runs(data, at, inside, first)
    return found, strange[number[found.starts]]


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: printable ones themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    """Little-endian 32-bit token ids of whole texts, the same as the tokenizer's own.

    With a vocabulary that marks word ends, lower-cases and drops white space, no
    token crosses a space, nor from letters to digits or marks.  Each distinct piece of a batch is then looked up once and
    remembered in two generations of at most ``YOUNG_WORDS`` pieces and one batch each; those not
    seen during a whole generation are forgotten.  Other vocabularies encode
    whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        kinds = [x["type"] for x in (rules.get("normalizer") or {}).get("normalizers") or []]
        self.by_word = (
            kinds == ["NFC", "Replace", "Lowercase"]
            and [x.get("type") for x in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"].get("Regex") == SPLIT
            and rules["model"].get("end_of_word_suffix") == "</w>"
        )
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        if self.by_word:
            self.model = Tokenizer(self.tokenizer.model)
            self.letters = _byte_letters()
            del self.letters[ord("\n")]  # it separates the words here
            self.ends = np.zeros(max(rules["model"]["vocab"].values()) + 1, bool)
            self.ends[[i for t, i in rules["model"]["vocab"].items() if t.endswith("</w>")]] = True

    def _encode_plain(self, parts: list[str]) -> list[bytes]:
        """Ids of letter runs, digits and marks."""
        mapped = "\n".join(parts).lower().encode().decode("latin-1").translate(self.letters).split("\n")
        ids = np.array(self.model.encode_batch_fast([mapped], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        return list(map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)))

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget_rare(self) -> None:
        """Keep a fixed number of words between tasks: those that both generations know come first."""
        short = {w: c for w, c in self.young.items() if len(w) <= LONGEST_KEPT}
        known = {w: c for w, c in short.items() if w in self.old}
        spare = max(WORDS_BETWEEN_TASKS - len(known), 0)
        fresh = islice(((w, c) for w, c in short.items() if w not in known), spare)
        self.young, self.old = {}, dict(islice(known.items(), WORDS_BETWEEN_TASKS)) | dict(fresh)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; null counts as empty."""
        if not self.by_word:
            return self._encode_whole([t or "" for t in texts.to_pylist()])
        if len(self.young) > YOUNG_WORDS:
            self.young, self.old = {}, {w: c for w, c in self.young.items() if len(w) <= LONGEST_KEPT}
        data, at = utf8(texts)
        found, odd = units(data, at)
        _, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
        starts, raw = found.starts[first], data.tobytes()
        spans = map(slice, starts.tolist(), (starts + found.lengths[first]).tolist())
        distinct = b"\n".join(map(raw.__getitem__, spans)).decode().split("\n") if len(first) else []
        coded = list(map(self.young.get, distinct))
        missing = [i for i, c in enumerate(coded) if c is None]
        for i in missing:
            coded[i] = self.old.get(distinct[i])
        odd = odd[first].tolist()
        for encode, kind in ((self._encode_plain, False), (self._encode_whole, True)):
            if new := [i for i in missing if coded[i] is None and odd[i] == kind]:
                for i, c in zip(new, encode([distinct[i] for i in new]), strict=True):
                    coded[i] = c
        self.young.update([(distinct[i], coded[i]) for i in missing])
        # Every piece's ids are copied from where those of the distinct ones lie in a row.
        ids, sizes = np.frombuffer(b"".join(coded), "<u4"), np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        lies, size = np.cumsum(sizes) - sizes, sizes[place]
        ends = np.concatenate(([0], np.cumsum(size)))
        out = ids[np.arange(ends[-1]) + np.repeat(lies[place] - ends[:-1], size)].tobytes()
        at = (4 * ends[found.at]).tolist()
        return [out[a:b] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its memory serves all of the worker's tasks."""
    return WordEncoder(path)
