"""SentencePiece encoding and decoding of full texts using suffix-array matching.

Pieces never cross word boundaries, so each batch of texts is reduced to the words missing from the
worker's cache. These are concatenated and indexed, every piece is looked up in the index, and the
matches are sorted by position and relaxed as lattice edges. Unigram and BPE models differ only in
their edge weights. The SentencePiece library is used to read the model file and apply its
normalization table, not to encode or decode.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import copysign
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from claimtide.functions import ColumnOrName
from claimtide.llm import lattice
from claimtide.llm.batches import (
    map_batches,
    map_texts,
    lengths_to_offsets,
    get_string_buffers,
)
from claimtide.llm.suffixes import Patterns
from claimtide.llm.tokenizing import CACHED_SLICE_BYTES, ID_BYTES, WordCache, pack_ids

# The SentencePiece whitespace marker, and the decoded text of an unknown piece.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

# Unigram score for each byte of a user-defined symbol after the first, so that it outscores other pieces.
_SYMBOL_BONUS = 0.1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary in which spaces occur only at the start of a piece.

    Attributes:
        pieces: The text that each id matches; empty for control, unknown and byte ids.
        scores: Each id's log probability, or its merge priority if ``merges``.
        merges: True for a BPE model, False for a unigram model.
        unknown_id: The id for a run of out-of-vocabulary characters when there is no byte fallback.
        byte_ids: The 256 byte-fallback ids, or empty if the model has none.
        normalize: Normalizes texts before matching, usually adding a leading space.
        symbols: The ids of a BPE model's user-defined symbols, which are never split or merged.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    merges: bool
    unknown_id: int
    byte_ids: Sequence[int]
    normalize: Callable[[list[str]], list[str]]
    symbols: Sequence[int] = ()

    def __post_init__(self) -> None:
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("Pieces that reach across words are not supported")

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a ``.model`` file."""
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = [
            (
                ""
                if any(check(id_) for check in special_checks)
                else model.id_to_piece(id_)
            )
            for id_ in ids
        ]
        scores = [model.get_score(id_) for id_ in ids]
        # BPE merge priorities are negated ranks, while log probabilities are never all integers.
        is_bpe = all(score.is_integer() for score in scores)
        if is_bpe and any(map(model.is_unused, ids)):
            raise ValueError(
                f"{path} merges through pieces that are switched off, which is not supported"
            )
        # Only user-defined symbols have a score of +0.0; the first merge has -0.0.
        symbols = [id_ for id_ in ids if pieces[id_] and copysign(1, scores[id_]) > 0]
        for id_ in symbols:
            scores[id_] = _SYMBOL_BONUS * (len(pieces[id_].encode()) - 1)
        return cls(
            pieces=[piece.replace(_SPACE_MARK, " ") for piece in pieces],
            scores=scores,
            merges=is_bpe,
            unknown_id=model.unk_id(),
            byte_ids=sorted(filter(model.is_byte, ids), key=model.id_to_piece),
            normalize=model.normalize,
            symbols=symbols if is_bpe else (),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        normalized = pa.array(self.normalize(texts.to_pylist()), pa.string())
        data, offsets = get_string_buffers(
            self._words(
                _split_words(pc.replace_substring(normalized, _SPACE_MARK, " "))
            )
        )
        return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, removing the leading space added by normalization."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self.unknown_id)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        nonempty_idx = np.append(
            np.flatnonzero(pc.binary_length(self._surfaces).to_numpy()[ids]), len(ids)
        )
        first_token_idx = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[first_token_idx[first_token_idx < offsets[1:]]] += len(self.pieces)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table of decoded bytes by id: all mid-text forms, followed by all start-of-text forms."""
        special_surfaces = {self.unknown_id: _UNKNOWN_TEXT.encode()} | {
            id_: bytes([n]) for n, id_ in enumerate(self.byte_ids)
        }
        dummy_prefix = self.normalize(["a"])[0][:-1].replace(_SPACE_MARK, " ")
        texts = [
            (id_, piece.removeprefix(prefix))
            for prefix in ("", dummy_prefix)
            for id_, piece in enumerate(self.pieces)
        ]
        return pa.array(
            [special_surfaces.get(id_, text.encode()) for id_, text in texts],
            pa.binary(),
        )

    @cached_property
    def _words(self) -> WordCache:
        patterns = Patterns(self.pieces)
        if self.merges:
            weight = lattice.bpe_merge_weight(self.pieces, self.scores, self.symbols)
        else:
            weight = lattice.unigram_weight(self.scores)
        return WordCache(
            lambda words: self._packed_ids(
                lattice.find_best_paths(words, patterns, weight, self.symbols)
            )
        )

    def _packed_ids(self, paths: pa.ListArray) -> pa.Array:
        edges = paths.flatten().to_numpy()
        offsets = paths.offsets.to_numpy()
        if not self.byte_ids:
            keep_mask = (
                (edges >= 0)
                | (np.roll(edges, 1) >= 0)
                | np.isin(np.arange(len(edges)), offsets)
            )
            edges = edges[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        encoded = pa.array(edges).dictionary_encode()
        ids = pack_ids(map(self._ids_of, encoded.dictionary.to_pylist())).take(
            encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _ids_of(self, edge: int) -> list[int]:
        if edge >= 0:
            return [edge]
        return (
            [self.byte_ids[byte] for byte in chr(~edge).encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every run of spaces, without copying the data."""
    data, text_offsets = get_string_buffers(texts)
    is_boundary = (
        np.diff((data == ord(" ")).view(np.int8), prepend=np.int8(0), append=np.int8(0))
        == 1
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


class PieceCodec:
    """Column functions for encoding and decoding with a model that is broadcast once.

    They run row by row without a shuffle, so duplicate rows, extra columns and empty tables need no
    special handling.
    """

    def __init__(self, spark: SparkSession, model: PieceModel):
        self._model = spark.sparkContext.broadcast(model)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, without BOS or EOS. A null or empty text gives an empty array."""
        model = self._model
        return map_texts(
            text,
            lambda texts: model.value.encode(texts),
            "array<int>",
            CACHED_SLICE_BYTES,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text. A null or empty array gives an empty string.

        Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and byte ids
        that form invalid UTF-8 decode as the replacement character.
        """
        model = self._model
        decoded_bytes = map_batches(
            coalesce(ids, array()),
            lambda id_lists: model.value.decode(id_lists),
            "binary",
        )
        return make_valid_utf8(decoded_bytes.cast("string"))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of the token ``ids`` and a ``restored`` flag, true if they decode to the exact input.

        The flag is false if normalization changes the text, the model cannot represent a character, or
        the text contains the whitespace marker itself.
        """
        model = self._model

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            is_restored = pc.equal(model.value.decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, is_restored], ["ids", "restored"])

        return map_texts(
            text,
            round_trip_batch,
            "ids array<int>, restored boolean",
            CACHED_SLICE_BYTES,
        )
