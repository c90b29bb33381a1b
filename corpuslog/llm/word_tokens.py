"""Token ids of whole texts from a word tokenizer of the ``tokenizers`` library.

The tokenizer must drop white space and end every word's last token with an end-of-word suffix.  Such
a tokenizer never looks across white space, so a text's ids are those of its words in turn, and each
distinct word is encoded once per worker instead of once per occurrence.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corpuslog.llm.worker_cache import worker_cache

#: Words whose ids a worker remembers; beyond, it forgets those that the last texts didn't have.
REMEMBERED_WORDS = 600_000
#: Words encoded in one call.
_AT_ONCE = 256

#: Latin letters below U+0240, perhaps followed by ASCII punctuation without apostrophe.
_LETTERS_THEN_MARKS = re.compile("([a-z\u00aa-\u023f]+)([!-&(-/:-@\\[-`{-~]*)")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file as text, to be sent to the tasks; by default ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


class WordTokenizer:
    """Encodes texts without added special tokens; names of special tokens in a text become their ids."""

    def __init__(self, definition: str, remembered_words: int = REMEMBERED_WORDS):
        self.remembered_words = remembered_words
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text as a list of unsigned 32-bit numbers; a null text has none."""
        texts = pc.fill_null(texts, "")
        # The names of special tokens are matched before the tokenizer lower-cases.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        codes = words.flatten().dictionary_encode()
        distinct = codes.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        if len(self.known) + len(new) > self.remembered_words:
            self.known = {"": b""} | {word: self.known[word] for word in distinct if word in self.known}
        self._learn(new)
        found = [self.known[word] for word in distinct]
        ids = _lists(found).take(codes.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.flatten())

    def _learn(self, words: list[str]) -> None:
        plain, whole, parts = set(), set(), {}
        for word in words:
            match = _LETTERS_THEN_MARKS.fullmatch(word)
            if match and (word.isascii() or match[1].lower().isalpha()):
                letters, marks = match.groups()
                plain.add(letters)
                if marks:
                    whole.add(marks)
                    parts[word] = (letters, marks)
            else:
                whole.add(word)
        self._encode_plain([w for w in plain if w not in self.known])
        whole = [w for w in whole if w not in self.known]
        found = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(whole, found))
        self.known.update((w, self.known[letters] + self.known[marks]) for w, (letters, marks) in parts.items())

    def _encode_plain(self, words: list[str]) -> None:
        """Words of letters alone have one end-of-word token each, so many are encoded as one text."""
        groups = [words[i : i + _AT_ONCE] for i in range(0, len(words), _AT_ONCE)]
        found = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, "<u4")
            stops = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            raw = ids.tobytes()
            self.known.update(zip(group, (raw[a:b] for a, b in zip([0, *stops], stops)), strict=True))


def _lists(raw: list[bytes]) -> pa.ListArray:
    """Raw unsigned 32-bit numbers as one Arrow list each."""
    offsets = np.zeros(len(raw) + 1, np.int32)
    np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) // 4, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(raw), "<u4")))


def worker_tokenizer(definition: str, remembered_words: int = REMEMBERED_WORDS) -> WordTokenizer:
    """The worker's tokenizer for this definition, which keeps its known words from task to task.

    It encodes on one thread, as a task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = ("word tokenizer", hash(definition), remembered_words)
    return worker_cache(key, lambda: WordTokenizer(definition, remembered_words))
