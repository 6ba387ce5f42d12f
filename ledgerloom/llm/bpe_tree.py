"""Byte-pair encoding and decoding of whole texts, with long unsplit runs encoded as a tree.

The tokenizer drops white space and never merges across it, so a text's tokens are
those of its runs of other characters, one after another.  Most runs repeat, and
each different run of a slice of rows is encoded once.  Many short runs are encoded as one text, with a
separator between them that has a token of its own.  Normalizing and splitting take most of a tokenizer's
time and are trivial for ASCII characters, so short ASCII runs go straight to the merges.

A run that is too long to encode in one go is halved until the pieces are short.
The pieces are encoded in parallel, then joined in pairs up the tree.  A cut changes
the tokens around it, so a window around each join is encoded again and grows
until it agrees with the left piece before the cut and with the right piece
after it: a token with the same id over the same characters on either side.
Byte-pair merges are local, so tokens beyond such a common token stay as they are.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.texts import once_per_worker, text_slices
from ledgerloom.llm.tokenizer_links import byte_symbols
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

PIECE_CHARS = 4096
WINDOW_CHARS = 64
CACHED_RUNS = 500_000
CACHED_BYTES = 64  # longer runs are forgotten after their slice of rows
RUNS_AT_ONCE = 1_000  # an encoded run takes much more memory than its ids
SEPARATOR = "|"

# the steps before merging that ``ASCII_PARTS`` repeats for ASCII text in lower case
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ASCII_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ a-z0-9]+")  # all but words

# a piece's tokens: ids, first characters and end characters in the run
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_merges(definition: str) -> tiktoken.Encoding | None:
    """The merges of a tokenizer from its JSON text, for parts of words that each end in a space.

    The space stands for the mark at the end of a word, and joins the byte before it first.
    None if the tokenizer prepares ASCII text in another way than ``ASCII_PARTS``, or if
    its ids do not follow the order of its merges.
    """
    parsed = json.loads(definition)
    model, splitter = parsed["model"], parsed["pre_tokenizer"] or {}
    first, *others = splitter.get("pretokenizers") or [{}]
    prepared = (
        (parsed["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and first == {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Removed", "invert": True}
        and [(o["type"], o.get("add_prefix_space"), o.get("use_regex")) for o in others] == [("ByteLevel", False, False)]
        and all(SEPARATOR in token["content"] for token in parsed["added_tokens"])
    )
    end = model.get("end_of_word_suffix")
    if not prepared or model["type"] != "BPE" or not end or model.get("dropout") or model.get("continuing_subword_prefix"):
        return None
    symbols, vocab = byte_symbols(), model["vocab"]
    single = [symbol + mark for symbol in symbols for mark in ("", end)]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if sorted(vocab.get(token, -1) for token in single) != list(range(512)) or [vocab.get(m) for m in merged] != list(range(512, len(vocab))):
        return None
    ranks = {bytes(symbols[c] for c in token.removesuffix(end)) + b" " * token.endswith(end): i for token, i in vocab.items()}
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


def _tokens(encoding, start: int) -> Tokens:
    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2) + start
    return np.array(encoding.ids, dtype=np.int32), offsets[:, 0], offsets[:, 1]


def _cut_points(start: int, end: int, piece: int) -> list[int]:
    """The ends of the halves of halves of ``start`` to ``end`` that hold at most ``piece`` characters."""
    if end - start <= piece:
        return [end]
    middle = (start + end) // 2
    return _cut_points(start, middle, piece) + _cut_points(middle, end, piece)


def _common(a: Tokens, b: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Places in ``a`` and ``b`` of a token that both have between the characters ``low`` and ``high``.

    Characters that give several tokens do not count: their tokens share one span.
    """
    there = {}
    for tokens, keep in ((a, True), (b, False)):
        ids, starts, ends = tokens
        for i in range(int(np.searchsorted(starts, low)), int(np.searchsorted(starts, high))):
            span = (int(starts[i]), int(ends[i]))
            alone = (i == 0 or starts[i - 1] != span[0]) and (i + 1 == len(ids) or starts[i + 1] != span[0])
            if not alone or span[1] > high:
                continue
            if keep:
                there[(int(ids[i]), *span)] = i
            elif (int(ids[i]), *span) in there:
                return there[(int(ids[i]), *span)], i
    return None


def join_pieces(tokenizer: Tokenizer, run: str, left: Tokens, right: Tokens, start: int, cut: int, end: int, window: int) -> Tokens:
    """The tokens of ``run[start:end]`` from those of its parts before and after ``cut``."""
    while True:
        low, high = max(start, cut - window), min(end, cut + window)
        middle = _tokens(tokenizer.encode(run[low:high], add_special_tokens=False), low)
        # the outer quarters of the window are cut off from their own context
        before = (0, 0) if low == start else _common(left, middle, low + window // 4, cut)
        after = (len(middle[0]), len(right[0])) if high == end else _common(middle, right, cut, high - window // 4)
        if before and after and before[1] <= after[0]:
            parts = zip(left, middle, right)
            return tuple(np.concatenate([a[: before[0]], m[before[1] : after[0]], b[after[1] :]]) for a, m, b in parts)
        window *= 2


def encode_run(tokenizer: Tokenizer, run: str, piece: int = PIECE_CHARS, window: int = WINDOW_CHARS) -> np.ndarray:
    """The ids of one run without white space, as one call of the tokenizer would give them.

    The tokenizer takes its special tokens out of a text first, so no cut may split one.
    """
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    parts = [part for part in re.split(f"({special})", run) if part] if special else [run]
    return np.concatenate([_encode_halves(tokenizer, part, piece, window) for part in parts])


def _encode_halves(tokenizer: Tokenizer, run: str, piece: int, window: int) -> np.ndarray:
    ends = _cut_points(0, len(run), piece)
    starts = [0, *ends[:-1]]
    encoded = tokenizer.encode_batch([run[a:b] for a, b in zip(starts, ends)], add_special_tokens=False)
    row = [(a, b, _tokens(e, a)) for a, b, e in zip(starts, ends, encoded)]
    while len(row) > 1:
        pairs = zip(row[::2], row[1::2])
        joined = [(a, c, join_pieces(tokenizer, run, x, y, a, b, c, window)) for (a, b, x), (_, c, y) in pairs]
        row = joined + row[len(row) - len(row) % 2 :]
    return row[0][2][0]


class RunEncoder:
    """Encodes texts run by run and keeps the ids of runs that it has seen; with ``decode`` it also decodes them."""

    def __init__(self, tokenizer: Tokenizer, piece: int = PIECE_CHARS, decode: bool = True, merges: tiktoken.Encoding | None = None):
        self.tokenizer, self.piece, self.decode, self.merges, self.seen = tokenizer, piece, decode, merges, {}
        separator = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else None
        # without a decoder a text is its tokens with a space between them
        plain = decode and tokenizer.decoder is None
        self.names = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string()) if plain else None

    def _encode_text(self, text: str, longest: int) -> np.ndarray:
        """The ids of a text without special tokens whose longest run has ``longest`` characters."""
        if self.merges and text.isascii() and longest <= CACHED_BYTES:
            return self.merges.encode_to_numpy(ASCII_PARTS.sub(r" \g<0> ", text.lower()) + " ").astype(np.int32)
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, dtype=np.int32)

    def _encode_short(self, runs: list[str]) -> list[bytes]:
        """The ids of each run."""
        if self.separator is not None and not any(SEPARATOR in run for run in runs):
            ids = self._encode_text(f" {SEPARATOR} ".join(runs), max(map(len, runs)))
            cuts = np.flatnonzero(ids == self.separator)
            if len(cuts) == len(runs) - 1:
                packed, size = ids.tobytes(), ids.itemsize
                starts, ends = [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(packed)]
                return [packed[start:end] for start, end in zip(starts, ends)]
        return [np.array(e.ids, dtype=np.int32).tobytes() for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]

    def _decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """What each text decodes to."""
        texts = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
        if self.names is None:
            return pa.array(self.tokenizer.decode_batch(texts.to_pylist(), skip_special_tokens=False), pa.string())
        names = pa.ListArray.from_arrays(texts.offsets, self.names.take(texts.values))
        return pc.binary_join(names, pa.scalar(" ", names.type.value_type)).cast(pa.string())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The ids of all texts in one array, the end of each text in it, and what each text decodes to, if asked for."""
        rows = [text.split() for text in texts]
        runs_here = set().union(*rows)
        new = runs_here.difference(self.seen)
        if len(self.seen) + len(new) > CACHED_RUNS:
            # frequent runs occur here too, so they stay
            self.seen = {run: ids for run, ids in self.seen.items() if run in runs_here}
        long = [run for run in new if len(run) > self.piece]
        marked = [run for run in new if SEPARATOR.encode() in run and len(run) <= self.piece]
        ascii_runs = [run for run in new.difference(long, marked) if run.isascii() and len(run) <= CACHED_BYTES]
        for kind in (marked, ascii_runs, list(new.difference(long, marked, ascii_runs))):
            for start in range(0, len(kind), RUNS_AT_ONCE):
                runs = kind[start : start + RUNS_AT_ONCE]
                self.seen.update(zip(runs, self._encode_short([run.decode() for run in runs])))
        for run in long:
            self.seen[run] = encode_run(self.tokenizer, run.decode(), self.piece).tobytes()
        found = [b"".join(map(self.seen.__getitem__, row)) for row in rows]
        for run in new:
            if len(run) > CACHED_BYTES:
                del self.seen[run]
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        ends = np.cumsum([len(x) // ids.itemsize for x in found], dtype=np.int64)
        return ids, ends, self._decode(ids, ends) if self.decode else pa.nulls(len(texts), pa.string())


def encode_documents(docs: DataFrame, definition: str, piece: int = PIECE_CHARS, decode: bool = True) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``; ``decoded`` is NULL without ``decode``.

    ``definition`` is the JSON text of a tokenizer that drops white space; strings
    of its special tokens count as those tokens.  ``decoded`` is the text that the
    ids decode to, special tokens included.  A NULL text counts as empty and
    gives no ids and an empty string; repeated rows each get their row.
    """

    def build() -> RunEncoder:
        return RunEncoder(load_tokenizer(definition), piece, decode, load_merges(definition))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the tokenizer is slow to load and never gives all of its memory back
        encoder = once_per_worker("run encoder", (definition, piece, decode), build)
        for batch in text_slices(batches):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ids, ends, decoded = encoder.encode(texts)
            offsets = np.append(0, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), decoded],
                ["doc_id", "ids", "decoded"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(compute, "doc_id long, ids array<int>, decoded string")
