"""Token ids of whole texts from a public tokenizer file, at the cost of its distinct words.

The ids are exactly those of ``Tokenizer.encode(text, add_special_tokens=False)``:
such tokenizers never join characters across the start of a run of white
space, so a text's ids are those of its pieces.  Each distinct piece of a slice
is looked up once, and plain words stay known from slice to slice.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailvec.llm.text_batches import ragged_sums, ragged_take, strings, whole_texts

#: White space as the tokenizers see it; Python's own notion also has four separators (U+001C to U+001F).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A space beside other white space: there a split at every space would not be safe.
DOUBLE_SPACE = r"[\pZ\s\x{85}\v] | [\pZ\s\x{85}\v]"
PUNCTUATION = ".,;:!?|#*$%&"
#: Letters below this one keep their form under normalisation, so a word of them is one unit of the tokenizer.
FIRST_UNSAFE = "ɐ"


def is_plain(word: str) -> bool:
    """Whether the tokenizer takes the word as one unit of unchanged letters (but for their case)."""
    return word.isalpha() and (word.isascii() or max(word) < FIRST_UNSAFE) and "İ" not in word


@lru_cache(maxsize=4)
def subword_encoder(path: str, special_as_text: bool = False) -> SubwordEncoder:
    """The worker's encoder of a tokenizer file, kept with its known words between tasks."""
    return SubwordEncoder(path, special_as_text=special_as_text)


class SubwordEncoder:
    """Encodes Arrow arrays of texts; null counts as the empty text.

    ``max_known`` bounds the plain words kept; beyond it the memory starts afresh.
    With ``special_as_text``, strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, max_known: int = 500_000, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.keeps_space = bool(self._ids(" "))
        self.lowers = self._ids("A") == self._ids("a")
        as_text = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = as_text(" ")[0][0] if self.keeps_space else ""
        # The vocabulary spells letters beyond ASCII as their bytes, each shown as one character.
        letters = [chr(c) for c in range(128, ord(FIRST_UNSAFE)) if chr(c).isalpha()]
        self.spelling = str.maketrans({c: as_text(c)[0][0] for c in letters})
        self.max_known = max_known
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        # By whether a space belongs to the word.  Code 0 stands for no ids.
        self.plain: dict[bool, dict[str, int]] = {False: {"": 0}, True: {}}
        self.tails: dict[str, int] = {"": 0}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.lengths = [0]
        self.used = 0
        self.newline = self._keep_texts(["\n"])[0]

    def _keep(self, ids: list[int], lengths: list[int]) -> range:
        """Stores runs of ids that stand behind each other in ``ids``; returns their codes."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.lengths += lengths
        return range(len(self.lengths) - len(lengths), len(self.lengths))

    def _keep_texts(self, texts: list[str]) -> range:
        found = [self._ids(text) for text in texts]
        return self._keep([i for ids in found for i in ids], list(map(len, found)))

    def _keep_plain(self, words: list[str], spaced: bool) -> None:
        """Encodes words of plain letters by the vocabulary's merges alone."""
        spelt = [w.lower() for w in words] if self.lowers else words
        spelt = [w if w.isascii() else w.translate(self.spelling) for w in spelt]
        merge = self.tokenizer.model.tokenize
        found = [merge(self.space + w) for w in spelt] if spaced else [merge(w) for w in spelt]
        codes = self._keep([t.id for tokens in found for t in tokens], list(map(len, found)))
        self.plain[spaced].update(zip(words, codes))

    def _codes(self, pieces: list[str], spaced: bool) -> np.ndarray:
        """Two codes for every piece, of its word and of the punctuation behind it.

        ``spaced``: every piece stands behind one space that belongs to it.
        """
        heads = [p.rstrip(PUNCTUATION) for p in pieces]
        tails = [p[len(h):] for p, h in zip(pieces, heads)]
        codes = list(map(self.plain[spaced].get, heads))
        new = [i for i, code in enumerate(codes) if code is None]
        self._keep_plain([w for w in {heads[i] for i in new} if is_plain(w)], spaced)
        other = []
        for i in new:
            codes[i] = self.plain[spaced].get(heads[i])
            if codes[i] is None:  # not a plain word: the whole piece is encoded as it stands
                other.append(i)
                tails[i] = ""
        whole = list({pieces[i] for i in other})
        at = dict(zip(whole, self._keep_texts([" " + p for p in whole] if spaced else whole)))
        for i in other:
            codes[i] = at[pieces[i]]
        unseen = list(set(tails).difference(self.tails))
        self.tails.update(zip(unseen, self._keep_texts(unseen)))
        return np.array([codes, list(map(self.tails.__getitem__, tails))], np.int32).T

    def _line_codes(self, pieces: list[str], spaced: bool) -> np.ndarray:
        """Codes of pieces that may hold the end of one line and the start of the next, as in ``end.\nStart``."""
        lefts, at, rights = list(pieces), [], []
        for i in [i for i, piece in enumerate(pieces) if "\n" in piece]:
            left, _, right = pieces[i].partition("\n")
            if left and right and not left[-1].isspace() and not right[0].isspace() and "\n" not in right:
                lefts[i] = left
                at.append(i)
                rights.append(right)
        codes = np.zeros((len(pieces), 5), np.int32)
        codes[:, :2] = self._codes(lefts, spaced)
        codes[at, 2] = self.newline
        codes[at, 3:] = self._codes(rights, spaced=False)
        return codes

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the distinct pieces, each piece as a position in them, and where each text begins."""
        texts = whole_texts(texts)
        if len(self.lengths) > self.max_known:
            self._forget()
        if not self.keeps_space:
            lists = pc.ascii_split_whitespace(texts)
        else:
            odd = pc.match_substring_regex(texts, DOUBLE_SPACE)
            lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        ends = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
        offsets, pieces = ends - ends[0], flat.indices.to_numpy(zero_copy_only=False)
        distinct = strings(flat.dictionary)
        if not self.keeps_space:
            return self._codes(distinct, spaced=False), pieces, offsets
        codes = self._line_codes(distinct, spaced=True)
        # The first piece of a text has no space before it, and odd texts are cut with care.
        rows = odd.to_numpy(zero_copy_only=False)
        first = strings(flat.dictionary.take(pa.array(pieces[offsets[:-1]])))
        own = {i: PIECE.findall(texts[int(i)].as_py()) for i in np.flatnonzero(rows)}
        heads = self._line_codes(first, spaced=False)
        pieces = pieces.copy()
        pieces[offsets[:-1]] = len(codes) + np.arange(len(first))
        codes = np.concatenate([codes, heads])
        if own:
            extra = self._line_codes([p for cut in own.values() for p in cut], spaced=False)
            parts, at = [], len(codes)
            codes = np.concatenate([codes, extra])
            for i in range(len(first)):
                cut = own.get(i)
                parts.append(pieces[offsets[i]:offsets[i + 1]] if cut is None else np.arange(at, at := at + len(cut)))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            pieces = np.concatenate(parts)
        return codes, pieces, offsets

    def lengths_of(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text."""
        codes, pieces, offsets = self._pieces(texts)
        size = np.array(self.lengths, np.int64)[codes].sum(axis=1)
        return ragged_sums(size[pieces], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind each other, and where each text begins in them."""
        codes, pieces, offsets = self._pieces(texts)
        lengths = np.array(self.lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        flat = codes.ravel()
        ids, ends = ragged_take(starts[flat], lengths[flat], self.ids)
        ends = ends[::codes.shape[1]]
        first, size = ends[:-1], np.diff(ends)
        ids, ends = ragged_take(first[pieces], size[pieces], ids)
        return ids, ends[offsets]
