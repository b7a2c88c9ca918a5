"""Tokenization of full texts using the vocabulary file of a public tokenizer.

Token ids are packed into one binary value per text as little-endian uint32. This is the layout that
training data loaders memory-map, and it is far cheaper for Spark to transfer than an array.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace, trim

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import (
    map_texts,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Word cache lookups use large slices. The encoder gets small ones because it needs about a
# hundred times its input size in memory.
CACHED_SLICE_BYTES = 5 * 2**20
_ENCODED_BYTES = 5 * 2**16


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(id_lists: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    id_lists = list(id_lists)
    offsets = (lengths_to_offsets([len(ids) for ids in id_lists]) * ID_BYTES).astype(
        np.int32
    )
    data = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class WordCache:
    """Per-worker cache of packed token ids by word, which avoids re-encoding repeated words.

    Above ``max_bytes`` the newest half is evicted; frequent words tend to appear early and so stay cached.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = 24 * 2**20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, word_lists: pa.ListArray) -> pa.Array:
        """Return the packed token ids for each list of words."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the requested words (the small side) and probe it with the cached words.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = np.flatnonzero(
            request_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._encode(new_words[chunk].to_pylist())
            for chunk in iter_slices(new_words, _ENCODED_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


class Tokenizer:
    """A tokenizer loaded from a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The file is read on the driver and broadcast, so executors need no local copy. Texts are
    encoded without BOS, EOS or padding tokens and are never truncated.

    Attributes:
        version: A digest of the file and the library version, which together determine the token ids.
        ignores_spacing: Whether encoding a text equals encoding each word and concatenating the ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        library = tokenizers if self._is_json else sentencepiece
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        self.ignores_spacing = self._is_json and _ignores_whitespace(content)
        self._content = spark.sparkContext.broadcast(content)

    def ids(self, text: ColumnOrName) -> Column:
        """Return the packed token ids of the full text. Null text yields no ids."""
        return self.map_ids(text, lambda packed: packed, "binary")

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count of the full text, or 0 for null."""
        return self.map_ids(
            text,
            lambda packed: pc.divide(pc.binary_length(packed).cast("int64"), ID_BYTES),
            "bigint",
        )

    def normalized(self, text: ColumnOrName) -> Column:
        """Normalize the text without changing its token ids."""
        if not self.ignores_spacing:
            return sanitize_text(text)
        return trim(regexp_replace(sanitize_text(text), r"\s{2,}|[\x09-\x0D]", " "))

    def map_ids(
        self,
        text: ColumnOrName,
        transform: Callable[[pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        """Tokenize the text and apply ``transform`` to the packed ids within the Python worker."""
        content = self._content
        is_json = self._is_json
        by_word = self.ignores_spacing
        slice_bytes = CACHED_SLICE_BYTES if by_word else _ENCODED_BYTES

        def encode_batch(texts: pa.Array) -> pa.Array:
            return transform(_get_encoder(content.value, is_json, by_word)(texts))

        return map_texts(text, encode_batch, return_type, slice_bytes)


@lru_cache(maxsize=1)
def _get_encoder(
    content: bytes, is_json: bool, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed ids, cached per worker for reuse across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = (
        _build_json_encoder(content)
        if is_json
        else _build_sentencepiece_encoder(content)
    )
    if not by_word:
        return lambda texts: pack_ids(encode(texts.to_pylist()))
    cache = WordCache(lambda words: pack_ids(encode(words)))
    return lambda texts: cache(pc.ascii_split_whitespace(texts))


def _build_json_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_sentencepiece_encoder(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)


def _ignores_whitespace(content: bytes) -> bool:
    """Check for an end-of-word suffix, no added tokens spanning words, and ids unaffected by whitespace."""
    config = json.loads(content)
    spans_words = any(
        len(f"x{token['content']}x".split()) > 1
        for token in config.get("added_tokens", [])
    )
    if spans_words or not config["model"].get("end_of_word_suffix"):
        return False
    sample_text = " One  two,\tit's\n\n3 4\x0b! ?\x0cé\r\nend "
    text_ids, *ids_per_word = _build_json_encoder(content)(
        [sample_text, *sample_text.split()]
    )
    return text_ids == list(chain.from_iterable(ids_per_word))
