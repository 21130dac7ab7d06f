"""Token ids of whole texts from a SentencePiece model, at the cost of its distinct words.

Pieces hold spaces only at their beginning, so a text's ids are those of its
words, each with the space before it.  Texts with other spacing than one space
between words are encoded as they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailvec.llm.text_batches import ragged_take, strings, whole_texts

SPACE = "▁"


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder of a model file, kept with its known words between tasks."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes Arrow arrays of texts; null counts as the empty text, which has no ids.

    ``max_known`` bounds the words kept; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, max_known: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.max_known = max_known
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _codes(self, words: list[str]) -> np.ndarray:
        """Positions of the words among the known ones, new words being encoded first."""
        if len(self.known) > self.max_known:
            self.known, self.ids, self.ends = {}, self.ids[:0], self.ends[:1]
        new = [w for w in words if w not in self.known]
        found = self.model.encode(new, num_threads=1)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind each other, and where each text begins in them."""
        texts = whole_texts(texts)
        odd = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        own = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        codes = self._codes(strings(flat.dictionary))[flat.indices.to_numpy(zero_copy_only=False)]
        ids, ends = ragged_take(self.ends[codes], self.ends[codes + 1] - self.ends[codes], self.ids)
        ends = ends[offsets - offsets[0]]
        if not len(own):
            return ids, ends
        whole = dict(zip(own.tolist(), self.model.encode(strings(texts.take(pa.array(own))), num_threads=1)))
        parts = [whole[i] if i in whole else ids[ends[i]:ends[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts).astype(np.int32), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def spellings(self) -> list[bytes]:
        """What each id stands for in a text, as bytes."""
        size = self.model.vocab_size()
        return [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
