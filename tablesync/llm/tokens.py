"""Tokenizing whole texts in bulk with a public tokenizer file.

Natural text repeats its words, so a task tokenizes a word once and looks it up from then on. This holds for tokenizers that
drop white space and so never join what it separates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesync.llm.shingles import slices

#: A tokenizer forgets its words beyond this many, to bound its memory.
MOST_WORDS = 1_000_000
#: Bytes of text that are tokenized together; a longer text stands alone.
PART_BYTES = 4 << 20


class WordTokenizer:
    """Token ids of texts, by a tokenizer given as the JSON text of its file.

    Raises ValueError for a tokenizer whose tokens depend on white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        one, two, both = (self._ids(t) for t in ("a.b", "9c", " a.b \n\t 9c "))
        if one + two != both:
            raise ValueError("this tokenizer's tokens depend on white space")
        self._folds = self._ids("TOKEN") == self._ids("token")
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._known = np.zeros(0, np.uint32)

    def _learn(self, words: pa.Array, together: int = 500) -> None:
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = words.to_pylist()
        lines = [" ".join(texts[k : k + together]) for k in range(0, len(texts), together)]
        ids, counts = [self._known], np.zeros(len(texts), np.int64)
        for k, line in enumerate(self._tokenizer.encode_batch(lines, add_special_tokens=False)):
            own = slice(k * together, (k + 1) * together)
            begins = np.concatenate(([0], np.cumsum(lengths[own] + 1)[:-1]))
            at = np.array([a for a, _ in line.offsets], np.int64)
            counts[own] = np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(begins))
            ids.append(np.array(line.ids, np.uint32))
        self._starts = np.concatenate((self._starts, len(self._known) + np.cumsum(counts) - counts))
        self._lengths = np.concatenate((self._lengths, counts))
        self._known = np.concatenate(ids)
        self._words = pa.concat_arrays([self._words, words])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each word of the texts its number, and for each text its first word, with the end at last."""
        # The replacement comes first: it writes a new array, and ascii_lower misreads slices of one.
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        # Special tokens are found before a tokenizer lowers letters, so texts that would gain one are left as they are.
        if self._folds:
            lower = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(lower, t.lower())).as_py() for t in self._special):
                texts = lower
        words = pc.split_pattern(texts, " ")
        bounds = np.asarray(words.offsets)
        coded = words.flatten().dictionary_encode()
        if len(self._words) > MOST_WORDS:
            self._forget()
        found = pc.index_in(coded.dictionary, value_set=self._words)
        if found.null_count:
            self._learn(coded.dictionary.filter(found.is_null()))
            found = pc.index_in(coded.dictionary, value_set=self._words)
        return found.to_numpy()[coded.indices.to_numpy()], bounds - bounds[0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        words, bounds = self._look_up(texts)
        total = np.concatenate(([0], np.cumsum(self._lengths[words])))
        return np.diff(total[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and the number of them in each text; a null text has none."""
        words, bounds = self._look_up(texts)
        lengths = self._lengths[words]
        ends = np.cumsum(lengths)
        total = np.concatenate(([0], ends))
        at = np.repeat(self._starts[words] - (ends - lengths), lengths) + np.arange(total[-1])
        return self._known[at], np.diff(total[bounds])


def text_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about PART_BYTES of text in that column."""
    for first, last in slices(batch.column(column).cast(pa.large_string()), PART_BYTES):
        yield batch.slice(first, last - first)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder is $TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
