"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotelake.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token id columns are binary, with each id packed as this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of words whose token ids each worker caches (about 80 MB).
WORD_CACHE_SIZE = 2_000_000

_ID_LIST_TYPE = pa.list_(pa.uint32())

# Words whose token ids depend on adjacent words if the tokenizer uses context across whitespace.
_PROBE_TEXT = "of the New York 1 23 it 's ... ! e \u0301 ΟΣ"

# Returns the concatenated token ids of all texts and the offsets that delimit each text.
EncodeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def get_max_token_id(definition: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def broadcast_encoder(
    spark: SparkSession, definition: str, eos_id: int
) -> EncodeFunction:
    """Return a function that tasks can call to encode texts and append `eos_id` to each.

    The definition is broadcast, so executors need no copy of the file. Workers cache broadcast
    values, so the encoder and its word cache are reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    return encode


class Encoder:
    """Produces the same ids as the tokenizer with special tokens, truncation and padding disabled.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is
    encoded only once, which is several times faster. Otherwise, texts are encoded in full.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_word = self._ignores_white_space()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.goes_by_word:
            words = split_words(texts.cast(pa.string()))
            id_lists = self._ids_of_words(words.vocabulary).take(words.codes)
            offsets = words.bounds
        else:
            id_lists = self._ids_of(texts.fill_null(""))
            offsets = np.arange(len(texts) + 1)
        ids = id_lists.flatten().to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        return ids, id_lists.offsets.to_numpy()[offsets].astype(np.int64)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        # Look up cached words in the small batch to avoid building a hash table of the large cache.
        positions = pc.index_in(self._known, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        new_words = words.take(cache_misses)
        new_ids = self._ids_of(new_words)
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if len(self._known) < WORD_CACHE_SIZE:
            self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        likely_to_recur = pc.less_equal(pc.binary_length(words), 32)
        self._known = pa.concat_arrays([self._known, words.filter(likely_to_recur)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, ids.filter(likely_to_recur)]
        )

    def _ids_of(self, strings: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = []
        offsets = [0]
        for batch in batched(strings.to_numpy(zero_copy_only=False), 8):
            for encoding in encode(batch, add_special_tokens=False):
                ids += encoding.ids
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def _ignores_white_space(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = " ".join([_PROBE_TEXT, *added]).split()
        per_word_ids = self._ids_of(pa.array(words)).flatten().to_pylist()
        joined = [sep + sep.join(words) + sep for sep in (*" \t\n\v\f\r", "  ", "\r\n")]
        return all(
            ids == per_word_ids for ids in self._ids_of(pa.array(joined)).to_pylist()
        )
