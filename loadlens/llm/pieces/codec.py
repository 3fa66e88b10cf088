"""Batch encoding and decoding of token IDs. The sentencepiece library is only used to load the model."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loadlens.errors import InputError
from loadlens.llm.common.batches import get_bytes_and_offsets
from loadlens.llm.pieces.backtracking import Segmenter

WORD_CACHE_SIZE = 200_000
MAX_CACHED_WORD_LENGTH = 32
ID_TYPE = np.dtype("<i4")

_SPACE_MARK = "▁"
_INVALID_BYTES = re.compile("[\udc80-\udcff]")
# Detects unsupported models: non-identity normalisation changes this text, and unigram models split it differently.
_PROBE_TEXT = (
    " Ａ ﬁne  day\tfor 123 unbelievably tokenizable strings: ñ, 语, \U0001f9ff "
)


class Codec:
    """Tokenizer for BPE models with byte fallback and no normalisation other than a leading space.

    Other models are rejected because the encoding would not match the one used in training.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        self._begin, self._end = (
            _pack_ids(i) if i >= 0 else b""
            for i in (processor.bos_id(), processor.eos_id())
        )
        self._piece_ids = {}
        self._byte_ids = {}
        self._silent = set()
        self._spaced = set()
        scores, surfaces = {}, []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i).replace(_SPACE_MARK, " ")
            if processor.is_byte(i):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = _pack_ids(i)
            elif processor.is_control(i):
                surfaces.append(b"")
                self._silent.add(i)
            elif processor.is_unknown(i):
                surfaces.append(processor.decode([i]).encode())
            else:
                surfaces.append(piece.encode())
                self._piece_ids[piece], scores[piece] = _pack_ids(
                    i
                ), processor.get_score(i)
                if piece.startswith(" "):
                    self._spaced.add(i)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._segmenter = Segmenter(scores)
        self._cached_ids = lru_cache(WORD_CACHE_SIZE)(self._word_ids)
        self._parted = _build_split_table(scores)

        expected = self._begin + _pack_ids(*processor.encode(_PROBE_TEXT)) + self._end
        if len(self._byte_ids) < 256 or self.encode(pa.array([_PROBE_TEXT])) != [
            expected
        ]:
            raise InputError(
                "Only merge-type models with byte fallback and no normalisation work"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed `ID_TYPE` token IDs, including BOS and EOS.

        BPE cannot merge two characters that are never adjacent within a piece, such as a letter and a
        space. Texts are split into words at these boundaries, and each distinct word is tokenized once.
        """
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""),
            unescaped,
            pc.utf8_replace_slice(unescaped, 0, 0, " "),
        )
        data, offsets = get_bytes_and_offsets(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted[_adjacent_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        ids_per_word = [
            (
                self._cached_ids(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._word_ids(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = get_bytes_and_offsets(
            pa.array(ids_per_word, pa.large_binary()).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)].tolist()
        return [
            self._begin + ids[start:end].tobytes() + self._end
            for start, end in pairwise(text_offsets)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs, mapping out-of-vocabulary IDs to the unknown token and invalid bytes to U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, _ = get_bytes_and_offsets(self._surfaces.take(ids))
        first_id = next((i for i in map(int, ids) if i not in self._silent), None)
        text_bytes = (data[1:] if first_id in self._spaced else data).tobytes()
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTES.sub(
                "\ufffd", text_bytes.decode(errors="surrogateescape")
            )

    def _word_ids(self, word: str) -> bytes:
        pieces = self._segmenter.split(word)
        return b"".join(
            [self._piece_ids.get(piece) or self._as_bytes(piece) for piece in pieces]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


@lru_cache(1)
def codec_of(model: bytes) -> Codec:
    """Return the model's codec. Each process reuses its latest codec and word cache across tasks."""
    return Codec(model)


def _adjacent_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table flagging `_adjacent_byte_pairs` that cross a character boundary and occur in no piece."""
    can_split = np.arange(1 << 16) & 0xC0 != 0x80
    can_split[
        _adjacent_byte_pairs(
            np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
        )
    ] = False
    return can_split


def _pack_ids(*ids: int) -> bytes:
    return b"".join(i.to_bytes(ID_TYPE.itemsize, "little") for i in ids)
