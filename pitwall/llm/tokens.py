"""Encode full texts as token ids using a pretrained ``tokenizers`` file."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitwall.llm.arrays import lengths_to_offsets

ID_BYTES = 4

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  two\twords,\r\nor a.b 1.2\x0b\x0c... \u0301Café! " + "s".join(
    string.punctuation
)
# Latin, Greek and Cyrillic letters, none of which combines with adjacent characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x500)])))


class Encoder:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    Two fast paths make this many times faster than encoding whole texts. Each is enabled only if
    it matches the tokenizer's output on a probe string:

    - A tokenizer that drops whitespace encodes words independently. Each distinct word is then
      encoded once, and the first 48 MB of results are cached for the lifetime of the encoder.
    - If it also normalises per character, words of plain letters are passed directly to its model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

        added_tokens = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        delimiters = [
            ord(char) for char in string.punctuation if char not in added_tokens
        ]
        self._ends_word = np.isin(np.arange(256), delimiters)
        self._spelling = _spelling(self._tokenizer)
        letters = "".join(map(chr, self._spelling))
        normalises_per_char = letters and self._encode_plain(
            [letters]
        ).to_pylist() == self._encode([letters])
        self._plain = rf"\A[ \n]?[{letters}]+\z" if normalises_per_char else r"\A\z"
        self._by_word = [*self._encode_by_word([_PROBE_TEXT]), b""] == self._encode(
            [_PROBE_TEXT, " \t\n"]
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each text."""
        return self._encode_by_word(texts) if self._by_word else self._encode(texts)

    def _encode_by_word(self, texts: list[str]) -> list[bytes]:
        words = _pre_tokenize(texts, self._ends_word)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        new_entries = self._learn(
            distinct_words.filter(
                pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
            )
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])

        entries = pa.concat_tables([cache_hits, new_entries])
        ids = (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, entries["word"]))
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _learn(self, words: pa.Array) -> pa.Table:
        is_plain = pc.match_substring_regex(words, self._plain)
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        ids = [
            self._encode_plain(
                plain_words[start : start + _WORDS_PER_CALL].to_numpy(False).tolist()
            )
            for start in range(0, len(plain_words), _WORDS_PER_CALL)
        ]
        ids.append(pa.array(self._encode(other_words.to_pylist()), pa.binary()))
        return pa.table(
            {
                "word": pa.concat_arrays([plain_words, other_words]),
                "ids": pa.concat_arrays(ids),
            }
        )

    def _encode_plain(self, words: list[str]) -> pa.Array:
        normalised_words = " ".join(words).translate(self._spelling).split()
        encoding = self._model.encode(
            normalised_words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), np.array(encoding.ids, "<u4"))
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each plain letter to its normalised, pre-tokenized form."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalised = {
        ord(letter): tokenizer.normalizer.normalize_str(letter) for letter in _LETTERS
    }
    pre_tokenize_str = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        code_point: pre_tokenize_str(form)[0][0]
        for code_point, form in normalised.items()
        if form.isalpha()
    }


def _pre_tokenize(texts: list[str], is_delimiter: np.ndarray) -> pa.ListArray:
    """Split each text before ASCII whitespace and before punctuation following a Latin-1 letter."""
    encoded = [text.encode() for text in texts]
    joined = b"".join(encoded)
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    data = np.frombuffer(joined, np.uint8)
    is_letter = (data | 0x20) - ord("a") < 26
    # In UTF-8, lead byte C3 marks an accented letter, except for the signs U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary = np.append((data == ord(" ")) | (data - ord("\t") < 5), True)
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter.take(data[1:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
