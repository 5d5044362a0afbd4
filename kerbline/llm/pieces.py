"""SentencePiece encoding, using dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is: encoding the pair's
concatenated text gives the same two tokens. Each prefix of a word therefore has exactly one possible last
token: the one ending there that is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the tokens ending at each position, and the ids are recovered by backtracking through the table.
"""

from __future__ import annotations

import string
from array import array
from functools import cache, lru_cache
from itertools import filterfalse, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    when,
)

from kerbline.llm.batches import lengths_to_offsets, gather_runs, with_computed_columns
from kerbline.llm.columns import empty_if_null
from kerbline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)

# Maximum number of entries in each task's word cache and token-pair cache.
_CACHE_SIZE = 2**18
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character that SentencePiece emits.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class Encoder:
    """Encodes batches of texts, preprocessed by `_mark_word_boundaries`, into token ids."""

    def __init__(self, model: PieceModel):
        entries = list(
            enumerate(zip(model.pieces, model.scores, model.kinds, strict=True))
        )
        self._pieces = model.pieces
        self._ranks = {
            piece: -score for _, (piece, score, kind) in entries if kind == NORMAL
        }
        self._byte_ids = {
            int(piece[3:5], 16): token
            for token, (piece, _, kind) in entries
            if kind == BYTE
        }
        self._automaton = ahocorasick.Automaton()
        for token, (piece, _, kind) in entries:
            if kind == NORMAL:
                self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._steps = cache(self._merge_steps)
        self._compatible = lru_cache(_CACHE_SIZE)(self._test_pair)
        self._known: dict[str, bytes] = {}

    def _merge_steps(self, token: int) -> list[tuple[float, str, str]]:
        """Return the BPE merges that build a token: each merge's rank, and the first and last part before it.

        The last step has an infinite rank. A token that is unreachable by merging has no steps.
        """
        parts, steps = list(self._pieces[token]), []
        while len(parts) > 1:
            rank, pos = min(
                (self._ranks.get(a + b, inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                return []
            steps.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, (inf, parts[0], parts[0])]

    def _test_pair(self, left: int | None, right: int) -> bool:
        """Return whether two adjacent tokens are both fully merged before any merge crosses their boundary."""
        if left is None or not self._steps(right):
            return bool(self._steps(right))
        left_steps = iter(self._steps(left))
        right_steps = iter(self._steps(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            # When ranks tie, the leftmost merge is applied first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_steps)
            elif left_rank < inf:
                left_rank, _, tail = next(left_steps)
            else:
                return True

    def _learn(self, words: list[str]) -> None:
        """Encode and cache sorted words, reusing the table entries for the prefix shared with the previous word."""
        is_compatible, prefix = self._compatible, ""
        last_tokens: list[int | None] = [None]
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            encoded_length = len(prefix)
            last_tokens[encoded_length + 1 :] = [None] * (len(word) - encoded_length)
            for pos, match in self._automaton.iter(word):
                if pos >= encoded_length and is_compatible(
                    last_tokens[pos + 1 - match[1]], match[0]
                ):
                    encoded_length = pos + 1
                    last_tokens[encoded_length] = match[0]
            self._known[word], prefix = self._read_backwards(word, last_tokens), word

    def _read_backwards(self, word: str, last_tokens: list[int | None]) -> bytes:
        ids, end = array("i"), len(word)
        while end:
            if (token := last_tokens[end]) is None:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= len(self._pieces[token])
                ids.append(token)
        return ids[::-1].tobytes()

    def __call__(self, marked_texts: pa.Array) -> pa.ListArray:
        words = pc.split_pattern(marked_texts, " ")
        dict_array = words.flatten().dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(sorted(filterfalse(self._known.__contains__, distinct_words)))
        encoded = list(map(self._known.__getitem__, distinct_words))
        # Frequent words tend to be cached first, so evict the newest entries.
        while len(self._known) > _CACHE_SIZE:
            self._known.popitem()
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)) // 4
        ids, offsets = gather_runs(
            np.frombuffer(b"".join(encoded), np.int32), offsets, dict_array.indices
        )
        return pa.ListArray.from_arrays(offsets[words.offsets.to_numpy()], ids)


class Decoder:
    """Decodes batches of token id lists into texts."""

    def __init__(self, model: PieceModel):
        special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_texts.get(kind, piece.replace(SPACE_MARKER, " ")).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]
        self._surfaces = np.frombuffer(
            b"".join(surfaces), np.uint8
        ), lengths_to_offsets([len(text) for text in surfaces])
        self._opens_word = np.array(
            [
                model.leading_space and piece.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_control)), ids, self._unknown)
        data, offsets = gather_runs(*self._surfaces, ids)
        is_control, texts = self._is_control[ids], []
        for start, end in pairwise(
            lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ).tolist()
        ):
            while start < end and is_control[start]:
                start += 1
            has_dummy_prefix = start < end and self._opens_word[ids[start]]
            # A multi-byte character cannot span a control piece.
            split_offsets = [
                offsets[start] + has_dummy_prefix,
                *offsets[start:end][is_control[start:end]],
                offsets[end],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[a:b].tobytes())
                    for a, b in pairwise(split_offsets)
                )
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _word_start_pattern(model: PieceModel) -> str:
    """Build a regex for boundaries that no piece crosses.

    It matches spaces, ASCII non-letters that never follow another character within a piece,
    and, after a letter, those that never follow a letter within a piece.
    """
    normal_pieces = (
        piece
        for piece, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == NORMAL
    )
    bigrams = {pair for piece in normal_pieces for pair in pairwise(piece)}
    non_letters = set(string.punctuation + string.digits + "\t\n")

    def build_char_class(excluded: set[str]) -> str:
        return (
            "".join(rf"\x{ord(char):02x}" for char in sorted(non_letters - excluded))
            + SPACE_MARKER
        )

    split_anywhere = build_char_class({second for _, second in bigrams})
    split_after_letters = build_char_class(
        {second for first, second in bigrams if first in string.ascii_letters}
    )
    return f"(?s)[{split_after_letters}](?:(?<={SPACE_MARKER}){SPACE_MARKER}*|(?<=[{split_anywhere}])|(?<=[A-Za-z].))"


def _mark_word_boundaries(text_col: str, model: PieceModel) -> Column:
    """Replace each space in ``text_col`` with the model's space marker, then insert a space before each word."""
    valid_text = make_valid_utf8(empty_if_null(text_col))
    prefixed_text = when(
        valid_text != "", concat(lit(" " * model.leading_space), valid_text)
    ).otherwise("")
    return regexp_replace(
        replace(prefixed_text, lit(" "), lit(SPACE_MARKER)),
        _word_start_pattern(model),
        " $0",
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the SentencePiece token ids of the full ``text``, and their count ``n_tokens`` to ``docs``.

    No BOS or EOS ids are added. Null and empty texts have no tokens. ``with_decoded`` adds the
    output of `decode_ids` in the same pass. All rows are preserved, including duplicates. Existing
    columns with the same names as the output columns are replaced.
    """

    def make_batch_fn():
        encode = Encoder(model)
        decode = with_decoded and Decoder(model)

        def encode_batch(marked_texts: pa.Array) -> list:
            ids = encode(marked_texts)
            return [ids, ids.value_lengths(), *([decode(ids)] if decode else [])]

        return encode_batch

    schema = "ids array<int>, n_tokens long" + ", decoded string" * with_decoded
    return with_computed_columns(
        docs, [_mark_word_boundaries("text", model)], make_batch_fn, schema
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the SentencePiece decoding of ``ids``, to ``df``.

    A null list is treated as empty. Null and out-of-vocabulary ids decode as the model's unknown piece.
    All rows are preserved, including duplicates. An existing ``decoded`` column is replaced.
    """

    def make_batch_fn():
        decode = Decoder(model)
        return lambda ids: [decode(ids)]

    return with_computed_columns(df, [col("ids")], make_batch_fn, "decoded string")
