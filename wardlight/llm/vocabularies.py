"""Load public tokenizer files and cache tokens per word, so that each distinct word is tokenised only once."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from wardlight.llm.batches import Texts, lengths_to_offsets, list_array

TOKEN_LISTS = pa.list_(pa.int32())
# Pre-tokenisation pattern that byte-level BPE rank files expect to be applied before merging.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_BYTES = 56 << 20
# BPE merging takes quadratic time, so long words are tokenised in chunks of this many characters.
_MAX_RANKED_WORD_LENGTH = 1024
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# A probe text and its words, with full stops and commas split from a preceding ASCII letter.
_PROBE_TEXT = " Two  words,\tit's.\n\n12 3\r\nÉté \u0301x ?! a.,b.'s\f. "
_PROBE_WORDS = "Two words , it's . 12 3 Été \u0301x ?! a .,b .'s .".split()

Encode = Callable[[Sequence[str]], pa.Array]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class WordTokenCache:
    """A cache of token ids by word, cleared when it exceeds ``limit`` bytes."""

    def __init__(self, encode: Encode, limit: int = _CACHE_MAX_BYTES) -> None:
        self._encode, self._limit = encode, limit
        self._forget()

    def tokens(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token list for each distinct word, encoding only cache misses."""
        if self._bytes > self._limit:
            self._forget()
        indices = pc.index_in(
            pa.chunked_array(self._words, pa.large_binary()), value_set=distinct_words
        )
        hits = indices.drop_null().to_numpy()
        cached_tokens = pa.chunked_array(self._tokens, TOKEN_LISTS).filter(
            indices.is_valid()
        )

        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        new_tokens = self._encode(Texts.of(new_words).decoded())
        if len(new_words):
            self._words.append(new_words)
            self._tokens.append(new_tokens)
            self._bytes += new_words.nbytes + new_tokens.nbytes
        return pa.concat_arrays([*cached_tokens.chunks, new_tokens]).take(
            np.concatenate([hits, misses]).argsort()
        )

    def _forget(self) -> None:
        self._words, self._tokens, self._bytes = [], [], 0


def flatten_tokens(
    tokens: pa.Array, word_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten token lists into one array of ids, and convert each text's word offset to a token offset."""
    return (
        tokens.flatten().to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy())[word_bounds],
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary for per-word token metrics. ``is_fallback`` flags the ids that encode raw bytes, not characters."""

    memo: WordTokenCache
    is_fallback: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece ``.model`` file or a ``.tiktoken`` rank file."""
        loaders = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
        if Path(path).suffix not in loaders:
            raise ValueError(f"{path} is not a {' or '.join(loaders)} file")
        encode, is_fallback = loaders[Path(path).suffix](path)
        # Use a smaller cache: several vocabularies are loaded at once, and cache misses are cheap for these tokenizers.
        return cls(WordTokenCache(encode, _CACHE_MAX_BYTES // 4), np.array(is_fallback))


class TextEncoder:
    """Encodes whole texts using a ``tokenizers`` JSON definition, without adding special tokens.

    A tokenizer that drops whitespace and splits off punctuation encodes each word independently, so its output is
    assembled from a per-word cache.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self._encode = lambda texts: _encode_each(tokenizer, texts)
        can_cache_words = (
            self._encode([_PROBE_TEXT]).flatten()
            == self._encode(_PROBE_WORDS).flatten()
        )
        self._memo = WordTokenCache(self._encode) if can_cache_words else None

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offset of each text within them."""
        if self._memo is None:
            return flatten_tokens(
                self._encode(texts.decoded()), np.arange(len(texts) + 1)
            )
        before_punctuation = np.flatnonzero(
            (texts.data[1:] == ord(".")) | (texts.data[1:] == ord(","))
        )
        words = texts.words(
            breaks=before_punctuation[_IS_LETTER[texts.data[before_punctuation]]] + 1
        )
        dict_encoded = words.spellings.to_arrow().dictionary_encode()
        return flatten_tokens(
            self._memo.tokens(dict_encoded.dictionary).take(dict_encoded.indices),
            words.bounds,
        )


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    """Tokenise each text independently. Batching them as pre-tokenised input needs few calls and no thread pool."""
    chunks = [pa.array([], TOKEN_LISTS)]
    for batch in batched(texts, 1000):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        chunks.append(
            list_array(lengths_to_offsets(lengths), np.array(encoding.ids, np.int32))
        )
    return pa.concat_arrays(chunks)


def _load_sentencepiece(path: str) -> tuple[Encode, list[bool]]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(words: Sequence[str]) -> pa.Array:
        return pa.array(model.encode(list(words), num_threads=1), TOKEN_LISTS)

    return encode, [
        model.is_byte(token_id) or model.is_unknown(token_id)
        for token_id in range(len(model))
    ]


def _load_tiktoken(path: str) -> tuple[Encode, list[bool]]:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    model = tiktoken.Encoding(
        Path(path).name,
        pat_str=RANK_FILE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode_word(word: str) -> list[int]:
        tokens = model.encode_ordinary(" " + word[:_MAX_RANKED_WORD_LENGTH])
        for start in range(_MAX_RANKED_WORD_LENGTH, len(word), _MAX_RANKED_WORD_LENGTH):
            tokens += model.encode_ordinary(
                word[start : start + _MAX_RANKED_WORD_LENGTH]
            )
        return tokens

    is_fallback = [False] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: pa.array([encode_word(word) for word in words], TOKEN_LISTS),
        is_fallback,
    )
