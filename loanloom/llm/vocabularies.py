"""Array-backed public BPE vocabularies. Each file is read once on the driver and serialized with the job's tasks."""

import base64
import json
import os
import re
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor

from loanloom.llm.merging import MergeTable
from loanloom.llm.ragged import Ragged, run_start_mask, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker.
_SPACE_MARKER = "▁"
# Pre-tokenization pattern for byte-level vocabularies.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sample text for detecting models whose normalization or algorithm differs from the one implemented here.
_PROBE_TEXT = "  Unbelievably,  the ﬁrst Ａccount\twas 1234.50 à Zürich \U0001f9fe\n "


class Vocabulary(ABC):
    """Base class for BPE vocabularies, which split texts into words and merge each word's symbols into tokens."""

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        words, tokens = self._distinct_words(texts)
        return words.spell(tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its id sequence."""
        words, tokens = self._distinct_words(texts)
        return words.with_values(tokens.lengths[words.values]).sums()

    def _distinct_words(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return word indices per text and token ids per word, tokenizing each distinct word only once."""
        words, offsets = self._split(texts)
        encoded_words = words.dictionary_encode()
        return Ragged(encoded_words.indices.to_numpy(), offsets), self._tokens(
            encoded_words.dictionary
        )

    @abstractmethod
    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and the offsets at which each text's words start."""

    @abstractmethod
    def _tokens(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback that prepends a space and applies no other normalization.

    The sentencepiece library is only used to load and validate the model. Other model types are rejected.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        ids = range(self.size)
        self.is_byte = np.array([model.is_byte(i) for i in ids])
        self._is_control = np.array([model.is_control(i) for i in ids])
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        normal_ids = (
            i
            for i in ids
            if not (self.is_byte[i] or self._is_control[i] or model.is_unknown(i))
        )
        pieces = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " "): i for i in normal_ids
        }

        # Out-of-vocabulary characters get temporary symbols above the id range until byte fallback replaces them.
        symbols = {
            char: self.size + ord(char) for piece in pieces for char in piece
        } | pieces
        chars = sorted(symbol for symbol in symbols if len(symbol) == 1)
        self._char_symbols = self.size + np.arange(ord(chars[-1]) + 1, dtype=np.int32)
        self._char_symbols[[ord(char) for char in chars]] = [
            symbols[char] for char in chars
        ]
        ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[
            1
        ].tolist()
        self._merges = MergeTable(
            (left, right, ranks[i], i)
            for piece, i in pieces.items()
            for left, right in _find_merge_pairs(piece, symbols)
        )

        surfaces = {i: piece.encode() for piece, i in pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        first_token_surfaces = surfaces | {
            i: piece.removeprefix(" ").encode() for piece, i in pieces.items()
        }
        self._surfaces = Ragged.of_bytes(
            pa.array(
                [
                    table.get(i, b"")
                    for table in (surfaces, first_token_surfaces)
                    for i in ids
                ]
            )
        )

        crosses_words = any(" " in piece.lstrip(" ") for piece in pieces)
        if crosses_words or self.encode(
            pa.array([_PROBE_TEXT])
        ).values.tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback, split at spaces and without normalisation"
            )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"token ids must lie between 0 and {self.size - 1}")
        # Look up each text's first piece in the second half of the table, which omits the space added by encoding.
        non_control_indices = np.flatnonzero(~self._is_control[ids.values])
        surface_ids = ids.values.copy()
        surface_ids[
            non_control_indices[run_start_mask(ids.owners()[non_control_indices])]
        ] += self.size
        if not np.any(self._is_control[ids.values[1:]] & self.is_byte[ids.values[:-1]]):
            try:
                return (
                    ids.with_values(surface_ids)
                    .spell(self._surfaces)
                    .to_binaries()
                    .cast(pa.string())
                )
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [
                self._decode_broken(row)
                for row in np.split(surface_ids, ids.offsets[1:-1])
            ],
            pa.string(),
        )

    def _decode_broken(self, surface_ids: np.ndarray) -> str:
        """Decode ids whose bytes may be invalid UTF-8. A control id also terminates a multi-byte sequence."""
        segments = np.split(
            surface_ids, np.flatnonzero(self._is_control[surface_ids % self.size])
        )
        text = "".join(
            self._surfaces.take(segment)
            .values.tobytes()
            .decode(errors="surrogateescape")
            for segment in segments
        )
        return re.sub("[\udc80-\udcff]", "�", text)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, each including its leading spaces. No piece crosses these boundaries."""
        text_bytes = Ragged.of_bytes(pc.replace_substring(texts, _SPACE_MARKER, " "))
        is_non_empty = text_bytes.lengths > 0
        data = np.insert(text_bytes.values, text_bytes.starts[is_non_empty], ord(" "))
        text_offsets = text_bytes.offsets + lengths_to_offsets(is_non_empty)
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & run_start_mask(is_space), True)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(data, word_offsets).to_binaries().view(pa.large_string())
        return words, np.searchsorted(word_offsets, text_offsets)

    def _tokens(self, words: pa.Array) -> Ragged:
        chars = Ragged.of_code_points(words)
        in_table = chars.values < len(self._char_symbols)
        symbols = np.where(
            in_table,
            self._char_symbols.take(chars.values, mode="clip"),
            self.size + chars.values,
        )
        return self._fall_back_to_bytes(self._merges.merge(chars.with_values(symbols)))

    def _fall_back_to_bytes(self, symbols: Ragged) -> Ragged:
        is_unknown = symbols.values >= self.size
        chars = (
            (symbols.values[is_unknown] - self.size)
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
        )
        char_bytes = Ragged.of_bytes(pa.array(list(chars), pa.string()))
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] = char_bytes.lengths
        ids = np.repeat(symbols.values, token_counts)
        ids[ids >= self.size] = self._byte_ids[char_bytes.values]
        return Ragged(ids, lengths_to_offsets(token_counts)[symbols.offsets])


class ByteVocabulary(Vocabulary):
    """A byte-level BPE vocabulary. Special token strings in the input are treated as plain text."""

    def __init__(self, byte_ids: list[int], merges: MergeTable):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._merges = merges

    @classmethod
    def from_ranks(cls, path: str) -> "ByteVocabulary":
        """Read a tiktoken file, which has a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = (
            (left, right, rank, rank)
            for token, rank in ranks.items()
            for left, right in _find_merge_pairs(token, ranks)
        )
        return cls([ranks[bytes([byte])] for byte in range(256)], MergeTable(merges))

    @classmethod
    def from_json(cls, path: str) -> "ByteVocabulary":
        """Read a Hugging Face tokenizers JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = (
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        )
        # The file maps space and non-printable bytes to consecutive characters from U+0100; other bytes map to themselves.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        return cls([ids[char] for char in byte_chars], MergeTable(merges))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = list(map(regex.compile(_BYTE_LEVEL_SPLIT).findall, texts.to_pylist()))
        return pa.array(
            chain.from_iterable(words), pa.large_string()
        ), lengths_to_offsets(np.array(list(map(len, words))))

    def _tokens(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        return self._merges.merge(
            word_bytes.with_values(self._byte_ids[word_bytes.values])
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `.model`, `.json` or `.tiktoken` file. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    path = str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return _read_vocabulary(path, os.stat(path).st_mtime_ns)


def load_sentencepiece_vocabulary(path: str | None = None) -> SentencePieceVocabulary:
    """Like `load_vocabulary`, but raise `ValueError` unless the file is a SentencePiece model."""
    vocabulary = load_vocabulary(path)
    if not isinstance(vocabulary, SentencePieceVocabulary):
        raise ValueError(f"{path} is not a SentencePiece model")
    return vocabulary


@lru_cache(maxsize=4)
def _read_vocabulary(path: str, modified: int) -> Vocabulary:
    readers = {
        ".model": SentencePieceVocabulary,
        ".json": ByteVocabulary.from_json,
        ".tiktoken": ByteVocabulary.from_ranks,
    }
    if Path(path).suffix not in readers:
        raise ValueError(f"{path} must end in one of {', '.join(readers)}")
    return readers[Path(path).suffix](path)


def _find_merge_pairs[Token: (str, bytes)](
    token: Token, symbols: dict[Token, int]
) -> list[tuple[int, int]]:
    """Return the ids of every pair of symbols that concatenates to `token`."""
    splits = ((token[:i], token[i:]) for i in range(1, len(token)))
    return [
        (symbols[left], symbols[right])
        for left, right in splits
        if left in symbols and right in symbols
    ]
