"""Token ids of many texts at once, inside a task."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from jobflow.llm.batches import binary_array, lengths_to_offsets, slice_by_cost

# How byte-level BPE splits a text before it merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A short word in Latin script with its leading space. All Unicode versions agree on these characters.
_PLAIN_WORD_PATTERN = r"\A[ \n][!-~\x{A1}-\x{17F}]{1,64}\z"
# Second-last bytes, in UTF-8, of the white space beyond ASCII.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_STEP_BYTES = 2**20


class Encoder:
    """Gives the ids that ``tokenizers`` gives for a tokenizer file, without adding special tokens.

    A byte-level BPE never merges across the end of a word, so each distinct word of a batch is encoded only
    once, the plain ones by the faster merge loop of ``tiktoken``. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(definition)
        self._added = [token["content"] for token in parsed["added_tokens"]]
        self._by_word = _is_plain_byte_bpe(parsed)
        if self._by_word:
            ranks = _byte_ranks(parsed["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each of the non-null ``texts``, a few texts at a time."""
        steps = [
            texts[rows]
            for rows in slice_by_cost(pc.binary_length(texts).to_numpy(), _STEP_BYTES)
        ]
        if not self._by_word:
            yield from map(self._encode_whole, steps)
            return
        splits = [_split_into_words(step) for step in steps]
        coded = (
            pa.chunked_array([words for words, _ in splits], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        ids_of_word = self._encode_words(coded.dictionary.cast(pa.string()))
        for start, (words, first_words) in zip(
            lengths_to_offsets([len(words) for words, _ in splits]), splits
        ):
            ids = ids_of_word.take(coded.indices.slice(start, len(words)))
            yield pa.ListArray.from_arrays(ids.offsets.take(first_words), ids.values)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one text, and divide its ids where their bytes add up to whole words."""
        data, offsets = _get_bytes_and_offsets(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        first_ids = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return pa.ListArray.from_arrays(first_ids.astype(np.int32), ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for chosen, encode in (
            (~is_plain, self._encode_whole),
            (is_plain, self._encode_plain),
        ):
            some = words.filter(chosen)
            encoded += [
                encode(some[rows])
                for rows in slice_by_cost(
                    pc.binary_length(some).to_numpy(), _STEP_BYTES // 8
                )
            ]
        places = (
            np.where(
                is_plain,
                np.count_nonzero(~is_plain) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(places)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Whether texts reach the merges unchanged but for the usual split, and ids follow the order of merges."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or definition["normalizer"]
    ):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and merged == list(range(256, 256 + len(merged)))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
    )


def _byte_ranks(vocabulary: dict[str, int], added: list[str]) -> dict[bytes, int]:
    """The vocabulary spells printable bytes as themselves, and the others as the characters from 256 on."""
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    spelling = {256 + place: byte for place, byte in enumerate(hidden)}
    return {
        token.translate(spelling).encode("latin-1"): id_
        for token, id_ in vocabulary.items()
        if token not in added
    }


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all ``texts`` end to end, and their offsets in it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut before each space or line feed that surely follows no white space. Also gives each text's first word."""
    data, offsets = _get_bytes_and_offsets(texts)
    cuts = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    wide = cuts[data[cuts - 1] >= 0x80]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[cuts] = True
    is_cut[wide[np.isin(data[wide - 2], _UNICODE_SPACE_BYTES)]] = False
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return binary_array(data, cuts), np.searchsorted(cuts, offsets)
