"""Encode texts as token ids using a `tokenizers` tokenizer file."""

import os
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from talentlake.llm.arrays import (
    binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from talentlake.llm.words import WHITE_SPACE, byte_mask

# Latin-1 letters, none of which combines with adjacent characters.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")

_PROBE_TEXT = "A word,  two\twords.\nIt's 3.14... naïve, OK.\r\n"


def vocabulary_path(name: str) -> str:
    """Return the path of tokenizer file `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _pre_tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and between an ASCII letter and a following period or comma.

    Return the pre-tokens and each text's offset into them.
    """
    data = b" " + b" ".join(texts)
    is_space, is_punct, is_letter = (
        byte_mask(data, chars) for chars in (WHITE_SPACE, b".,", ascii_letters.encode())
    )
    is_start = np.append(
        False, is_space[:-1] & ~is_space[1:] | is_letter[:-1] & is_punct[1:]
    )
    non_space_bytes = np.frombuffer(data.translate(None, WHITE_SPACE), np.uint8)
    byte_offsets = np.append(
        np.flatnonzero(is_start.compress(~is_space)), len(non_space_bytes)
    )
    text_offsets = np.searchsorted(
        np.flatnonzero(is_start), lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return binary_column(byte_offsets, non_space_bytes), text_offsets


class _WordCache:
    """A direct-mapped cache of token ids, indexed by word hash and backed by 60 MB of fixed-size arrays."""

    SLOTS, WORD_BYTES, MOST_IDS = 2**20, 24, 8

    def __init__(self):
        self._words = np.zeros((self.SLOTS, self.WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros((self.SLOTS, self.MOST_IDS), np.uint32)
        self._counts = np.zeros(self.SLOTS, np.uint8)

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return each word's token ids as bytes. Cache misses are computed by `encode` and evict colliding entries."""
        prefixes = pc.binary_slice(words, 0, self.WORD_BYTES).view(pa.string())
        padded = pc.ascii_rpad(prefixes, self.WORD_BYTES).buffers()[2]
        keys = np.frombuffer(
            padded, np.uint64, len(words) * self.WORD_BYTES // 8
        ).reshape(-1, self.WORD_BYTES // 8)
        slots = (
            reduce(lambda acc, chunk: mix64(acc ^ chunk), keys.T, np.uint64(0))
            % self.SLOTS
        ).astype(np.int64)
        fits_key = pc.binary_length(words).to_numpy() <= self.WORD_BYTES
        is_hit = (
            fits_key
            & (self._counts[slots] > 0)
            & (self._words.take(slots, axis=0) == keys).all(axis=1)
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = self._counts[slots[hits]]
        cached = binary_column(
            lengths_to_offsets(counts),
            self._ids.take(concat_ranges(slots[hits] * self.MOST_IDS, counts)),
        )
        encoded = encode(words.take(misses).to_numpy(zero_copy_only=False).tolist())
        self._remember(slots[misses], keys[misses], fits_key[misses], encoded)
        return pa.concat_arrays([cached, pa.array(encoded, pa.binary())]).take(
            np.argsort(np.append(hits, misses))
        )

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        fits_key: np.ndarray,
        encoded: list[bytes],
    ) -> None:
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        counts = np.fromiter(map(len, encoded), np.int64) // 4
        cacheable = np.flatnonzero(fits_key & (counts <= self.MOST_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._words[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids.put(
            concat_ranges(slots * self.MOST_IDS, counts[selected]),
            ids[concat_ranges(lengths_to_offsets(counts)[selected], counts[selected])],
        )


class _WorkerTokenizer:
    """A tokenizer and its word cache, local to one worker process."""

    def __init__(self, definition: str, literal_special_tokens: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_special_tokens
        self._cache = _WordCache()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        matches_pipeline = [self._model_ids(_PLAIN_LETTERS)] == self._ids(
            [_PLAIN_LETTERS.encode()]
        )
        self._spells_by_letter = matches_pipeline and not any(
            token.content.isalpha() for token in added_tokens
        )

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _model_ids(self, word: str) -> bytes:
        """Encode a word of Latin-1 letters directly with the model, at a quarter of the full pipeline's cost."""
        return array(
            "I",
            [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ],
        ).tobytes()

    def _word_ids(self, words: Sequence[bytes]) -> list[bytes]:
        if not self._spells_by_letter:
            return self._ids(words)
        matches = [
            _PLAIN_WORD.fullmatch(word.decode(errors="replace")) for word in words
        ]
        fallback_ids = iter(
            self._ids([word for word, match in zip(words, matches) if not match])
        )
        return [
            self._model_ids(match.string) if match else next(fallback_ids)
            for match in matches
        ]

    def _ids(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = []
        while batch := list(islice(decoded, 1000)):
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids += [array("I", encoding.ids).tobytes() for encoding in encoded]
        return ids

    def encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(texts)
        return np.frombuffer(b"".join(ids), np.uint32), lengths_to_offsets(
            [len(text_ids) // 4 for text_ids in ids]
        )

    def encode_by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, text_offsets = _pre_tokenize(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        ids = self._cache.ids_of(pre_tokens.dictionary, self._word_ids)
        _, byte_offsets, data = (
            ids.cast(pa.large_binary()).take(pre_tokens.indices).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(pre_tokens) + 1)[text_offsets]
            // 4
        )
        return np.frombuffer(data, np.uint32, offsets[-1]), offsets


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use in Spark tasks. Its definition is read once on the driver and broadcast."""

    digest: str
    definition: Broadcast = field(compare=False)
    end_id: int
    by_word: bool
    literal_special_tokens: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        end_id: int,
        by_word: bool = False,
        literal_special_tokens: bool = False,
    ) -> "Encoder":
        """Load the tokenizer at `path`, with `end_id` as the end-of-document token.

        `by_word` encodes each distinct word only once, which is many times faster. It produces the same ids for
        tokenizers that drop whitespace and split letters from punctuation; others raise `ValueError`. With
        `literal_special_tokens`, special token strings in the input are encoded as ordinary text.
        """
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            tokenizer = _WorkerTokenizer(definition, literal_special_tokens)
            probe = [_PROBE_TEXT.encode()]
            if not np.array_equal(
                tokenizer.encode_by_word(probe)[0], tokenizer.encode_whole(probe)[0]
            ):
                raise ValueError(f"The ids of {path} depend on more than single words")
        digest = sha256(definition.encode()).hexdigest()
        return cls(
            digest,
            spark.sparkContext.broadcast(definition),
            end_id,
            by_word,
            literal_special_tokens,
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending `end_id` to each. Return the concatenated ids and per-text token counts."""
        tokenizer = _get_worker_tokenizer(self)
        ids, offsets = (
            tokenizer.encode_by_word(texts)
            if self.by_word
            else tokenizer.encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


@lru_cache(maxsize=1)
def _get_worker_tokenizer(encoder: Encoder) -> _WorkerTokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WorkerTokenizer(encoder.definition.value, encoder.literal_special_tokens)
