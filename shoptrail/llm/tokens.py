"""Executor-side tokenization of texts into token ids."""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

Encoder = Callable[[pa.StringArray], Iterator[np.ndarray]]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXTS_PER_BATCH = 64
_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])
    if letter.isalpha()
)
# Excludes the apostrophe, which tokenizers attach to the letters that follow it.
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PROBE_TEXT = f"Don't  split,\tthese words: 3.14 (Straße)\n<|endoftext|> naïve… {_LATIN_LETTERS} end{_PUNCTUATION} "


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Build a function that encodes texts as token ids from a ``tokenizers`` JSON definition.

    No special tokens are added. If a probe text shows that the tokenizer is case-insensitive and encodes
    words independently, each distinct word is tokenized only once per call, which is many times faster.
    Otherwise, the encoder falls back to tokenizing full texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.StringArray) -> Iterator[np.ndarray]:
        return (
            np.array(
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.int32
            )
            for text in texts
        )

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full_texts
    encode_by_word = _make_word_encoder(tokenizer, encode_full_texts)
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if np.array_equal(*encode_by_word(probe), *encode_full_texts(probe))
        else encode_full_texts
    )


def _make_word_encoder(tokenizer: Tokenizer, encode_full_texts: Encoder) -> Encoder:
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): "".join(part for part, _ in pre_tokenize(normalize(letter)))
        for letter in _LATIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize

    def encode_letters(runs: pa.StringArray) -> pa.ListArray:
        """Encode runs of Latin letters directly with the model, since they need no splitting."""
        ids, offsets = array("i"), array("i", [0])
        for run in runs.to_numpy(zero_copy_only=False):
            ids.fromlist(
                [
                    token.id
                    for token in tokenize(
                        run if run.isascii() else run.translate(char_map)
                    )
                ]
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def encode_remainders(remainders: pa.StringArray) -> pa.ListArray:
        return pa.array(encode_full_texts(remainders), _TOKEN_IDS_TYPE)

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_simple_word = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        letters = pc.utf8_lower(
            pc.ascii_rtrim(pc.if_else(is_simple_word, words, ""), _PUNCTUATION)
        )
        remainders = pc.if_else(is_simple_word, suffixes, words)
        part_ids = [
            _encode_deduplicated(letters, encode_letters),
            _encode_deduplicated(remainders, encode_remainders),
        ]
        interleaved = pa.concat_arrays(part_ids).take(
            np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
        )
        return _concat_lists(interleaved, 2 * np.arange(len(words) + 1))

    def encode_texts(texts: pa.StringArray) -> Iterator[np.ndarray]:
        text_offsets, words = _dictionary_encode_words(texts)
        # Release memory between steps; the allocator would otherwise retain it while the next step runs.
        pa.default_memory_pool().release_unused()
        ids_by_word = encode_words(words.dictionary)
        pa.default_memory_pool().release_unused()
        for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
            offsets = text_offsets[batch_start : batch_start + _TEXTS_PER_BATCH + 1]
            ids_by_text = _concat_lists(
                ids_by_word.take(words.indices[offsets[0] : offsets[-1]]),
                offsets - offsets[0],
            )
            ids = ids_by_text.values.to_numpy()
            yield from (
                ids[start:end]
                for start, end in pairwise(ids_by_text.offsets.to_pylist())
            )

    return encode_texts


def _dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on whitespace and return per-text offsets and the flattened, dictionary-encoded words."""
    words = pc.ascii_split_whitespace(texts)
    return words.offsets.to_numpy(), words.values.dictionary_encode()


def _encode_deduplicated(
    values: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    dict_encoded = values.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
