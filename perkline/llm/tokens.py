"""Token ids of whole texts, by a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text to encode at a time: the more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
_KEPT_WORDS = 1_000_000
#: How a byte-level vocabulary writes the space.
_SPACE = "\u0120"


class Encoder:
    """Encodes whole texts, each distinct word once.

    Such a vocabulary never merges across a space that is followed by a visible character, so a text's ids are those of
    its words, each with the space before it, one after the other.  Words met before are kept, up to a bound.  Texts
    where that rule could fail (runs of white space, special tokens) are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True
        #: Words, a text's first word with a space before it; their ids end to end; where each begins; whether a text
        #: with the word has to be encoded whole.
        self.known = (pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, words: pa.Array) -> tuple[pa.Array, list[np.ndarray], np.ndarray, np.ndarray]:
        """Ids, lengths and the need to encode whole of words not met before.

        Many are encoded at once, each with a space before it; a space starts each word's first id.
        """
        each = words.to_pylist()
        plain = np.array([w[:1] > " " and not w[0].isspace() for w in each], bool)
        first = np.array([w[:1] == " " for w in each], bool)
        ids, sizes = [], np.zeros(len(each), np.int64)
        order = [*np.flatnonzero(plain).tolist()]
        for at in range(0, len(order), 1000):
            text = " " + " ".join([each[i] for i in order[at:at + 1000]])
            if any(s in text for s in self.specials):
                plain[[i for i in order[at:at + 1000] if any(s in each[i] for s in self.specials)]] = False
                text = "".join([" " + each[i] for i in order[at:at + 1000] if plain[i]])
            some = np.array(self._whole([text])[0], np.uint32)
            starts = np.flatnonzero(self.spaced[some])
            sizes[[i for i in order[at:at + 1000] if plain[i]]] = np.diff(np.append(starts, len(some)))
            ids.append(some)
        heads = self._whole([each[i][1:] for i in np.flatnonzero(first)])
        sizes[first] = [len(x) for x in heads]
        ids += [np.array(x, np.uint32) for x in heads]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(first), np.flatnonzero(~plain & ~first)])
        return words.take(pa.array(order)), ids, sizes[order], (~plain & ~first)[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text's begin; NULL counts as empty."""
        if not len(column):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        split = pc.split_pattern(column.cast(pa.string()).fill_null(""), " ")
        parts, begins = split.flatten(), np.asarray(split.offsets)[:-1] - split.offsets[0].as_py()
        coded, heads = parts.dictionary_encode(), parts.take(pa.array(begins)).dictionary_encode()
        used = pa.concat_arrays([coded.dictionary, pc.binary_join_element_wise("", heads.dictionary, " ")])
        words, ids, bounds, odd = self.known
        missing = used.filter(pc.is_null(pc.index_in(used, value_set=words)))
        if len(missing):
            new, new_ids, sizes, new_odd = self._new(missing)
            words, ids = pa.concat_arrays([words, new]), np.concatenate([ids, *new_ids])
            bounds, odd = np.concatenate([bounds, bounds[-1] + np.cumsum(sizes)]), np.concatenate([odd, new_odd])
            if len(words) <= _KEPT_WORDS:
                self.known = (words, ids, bounds, odd)
        at = np.array(coded.indices)
        at[begins] = np.asarray(heads.indices) + len(coded.dictionary)
        at = np.asarray(pc.index_in(used, value_set=words))[at]
        length = np.diff(bounds)[at]
        after = np.cumsum(length)
        source = np.repeat(bounds[at] - (after - length), length)
        source += np.arange(len(source))
        out, ends = ids[source], np.append((after - length)[begins], after[-1])
        whole = np.flatnonzero(np.logical_or.reduceat(odd[at], begins))
        if len(whole):
            each = np.split(out, ends[1:-1])
            for i, got in zip(whole, self._whole(column.take(pa.array(whole)).to_pylist())):
                each[i] = np.array(got, np.uint32)
            out, ends = np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
        return out, ends


_ENCODERS: dict[str, Encoder] = {}


def encoder(name: str = TOKENIZER_FILE) -> Encoder:
    """The encoder of this process for a vocabulary file, a path or a name in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
