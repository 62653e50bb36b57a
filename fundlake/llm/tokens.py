"""Token ids of texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundlake.llm.words import gather, pieces, split_words

#: Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This equals encoding whole texts for a tokenizer that drops white space and
    case, splits letters from punctuation, and marks the last token of a word
    with ``</w>``, as the ``word_bpe`` files do.  Strings of special tokens inside
    a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Remembers the ids of words in lower case (A-Z).

        The model takes words of a-z as they are.  Words with other letters are
        normalized, many at a time.
        """
        letters = [w for w in words if w.isalpha()]
        plain = [w for w in letters if w.isascii()]
        ids, ends = [], []
        for word in plain:
            ids += [token.id for token in self.model.tokenize(word)]
            ends.append(len(ids))
        self.remember(plain, np.array(ids, "<u4"), np.array(ends, np.int64))
        letters = [w for w in letters if not w.isascii()]
        for lo in range(0, len(letters), 2000):
            some = letters[lo:lo + 2000]
            ids = self.ids(" ".join(some))
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(some):
                self.remember(some, ids, ends)
        for word in words:  # also letters that turn into more than letters in lower case
            if word not in self.known:
                self.known[word] = self.ids(word).tobytes()

    def remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        held, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.known[word] = held[start:end]
            start = end

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end`` after each text, and where each text starts (one more at the end)."""
        codes, starts, words = split_words(texts, lower=True)
        parts = pa.concat_arrays(stems_and_tails(words)).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in names if w not in self.known])
        ids = [self.known[w] for w in names]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        part = parts.indices.to_numpy(zero_copy_only=False).reshape(2, -1).T  # stem and tail of each word
        flat = gather(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(lengths) - lengths)[part.ravel()], lengths[part.ravel()])
        lengths = np.append(lengths[part].sum(1), 1)
        ended = np.insert(codes.astype(np.int64), starts[1:], len(words))
        per_word = lengths[ended]
        where = np.concatenate([[0], np.cumsum(per_word)])
        return gather(np.append(flat, np.uint32(end)), (np.cumsum(lengths) - lengths)[ended], per_word), where[starts + np.arange(len(starts))]


def stems_and_tails(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word up to its last letter and the punctuation after it; whole words if anything else follows.

    ``words`` are a whole array, not a slice of one.
    """
    stems = pc.ascii_rtrim(words, characters=punctuation)
    stems = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words)
    sizes, kept = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (words, stems))
    cut = sizes - kept
    tails = gather(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.cumsum(sizes) - cut, cut)
    offsets = np.concatenate([[0], np.cumsum(cut)]).astype(np.int32)
    return stems, pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(tails))


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 4096, end: int = 1) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every text.

    ``ids`` are little-endian unsigned 32-bit numbers.  Only texts with more than
    ``most`` ids, the ``end`` included, are cut.  A null text counts as empty and
    has one piece, the ``end`` alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            for part in pieces(batch):
                ids, where = words.encode(part["text"], end)
                count = -(-np.diff(where) // most)
                doc = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * most
                length = np.minimum(np.diff(where)[doc] - start, most)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), binary],
                    ["doc_id", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, piece int, start long, length long, ids binary")
