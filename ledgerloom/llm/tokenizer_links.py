"""Which tokens of two tokenizers cover the same text.

One tokenizer merges bytes, the other characters with a fallback to bytes.  Both encode each text once, and its links are stored.
Dictionaries lead from the end byte of each token to its number.  The ends that both tokenizers have
cut the two lists of ids into groups.  Within a group, tokens that overlap are linked.  A link's support is the
number of documents that hold the same two ids linked.

Support of common links, at least one in ``COMMON`` of all, goes to the tasks; that of all others is joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import once_per_worker, text_slices
from ledgerloom.session import ensure_checkpoint_dir, new_run_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

COMMON = 200_000
BYTES_AT_ONCE = 500_000  # of text, whose dictionaries take about 100 times the space
LINKS_AT_ONCE = 500_000

# how byte-level BPE splits a text before merging
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The byte of each character in a byte-level vocabulary: printable ones stand for themselves, others follow at 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_byte_tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON text; strings of special tokens are plain text to it.

    Ids must follow the order of the merges, as they do where merges built the vocabulary.
    """
    symbols, model = byte_symbols(), json.loads(definition)
    special = {token["content"] for token in model["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, definition: str, model: bytes):
        self.bytes, self.pieces = load_byte_tokenizer(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.content = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes = np.array([len(self.bytes.decode_single_token_bytes(i)) for i in range(self.bytes.n_vocab)], dtype=np.int64)
        self.b_sizes = np.array([len(token) for token in self.content], dtype=np.int64)
        # ids as text, followed by what comes after them: a further id, or the end of a side of a group
        a_ids, b_ids = map(str, range(len(self.a_sizes))), map(str, range(len(self.b_sizes)))
        a_ids, b_ids = list(a_ids), list(b_ids)
        self.written = [i + mark for ids, marks in ((a_ids, ",|"), (b_ids, ",;")) for mark in marks for i in ids]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text, none for texts that are empty or that a tokenizer changes."""
        none = np.zeros(0, dtype=np.int32)
        for text, b in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1)):
            whole = f" {text}"
            if text and b"".join([self.content[i] for i in b]) == whole.encode():
                yield np.array(self.bytes.encode_ordinary(whole), dtype=np.int32), np.array(b, dtype=np.int32)
            else:
                yield none, none


def _pair(definition: str, model: bytes) -> TokenizerPair:
    return once_per_worker("tokenizer pair", (definition, model), lambda: TokenizerPair(definition, model))


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of tokens after which both tokenizers have an end, starting with 0."""
    a_at = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    # ascending, as the ends are
    common = [end for end in b_at if end in a_at]
    return np.array([0, *map(a_at.__getitem__, common)]), np.array([0, *map(b_at.__getitem__, common)])


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the two tokens of every link."""
    a_size, b_size = np.diff(a_cuts), np.diff(b_cuts)
    # one token on a side overlaps all on the other
    plain = (a_size == 1) | (b_size == 1)
    links = np.where(plain, np.maximum(a_size, b_size), 0)
    group = np.repeat(np.arange(len(links)), links)
    step = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    a_places = a_cuts[:-1][group] + np.where(a_size[group] > 1, step, 0)
    b_places = b_cuts[:-1][group] + np.where(b_size[group] > 1, step, 0)
    # where both sides have several, each end of either side closes one link
    a_inside, b_inside = (ends[np.repeat(~plain, size)] for ends, size in ((a_ends, a_size), (b_ends, b_size)))
    ends = np.union1d(a_inside, b_inside)
    return np.append(a_places, np.searchsorted(a_ends, ends)), np.append(b_places, np.searchsorted(b_ends, ends))


def _packed(linked: np.ndarray) -> bytes:
    """Both ids of some links in few bytes, so that a batch of rows stays small."""
    return pa.compress(linked.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n_links: int) -> np.ndarray:
    """Each link as both ids in one number."""
    linked = np.frombuffer(pa.decompress(packed, 8 * n_links, "zstd", asbytes=True), dtype=np.int32).reshape(2, n_links)
    return linked[0].astype(np.int64) << 32 | linked[1]


def align_texts(texts: list[str | None], pair: TokenizerPair) -> dict[str, pa.Array]:
    """For each text its numbers of tokens and groups, the groups as text and all links, packed.

    The texts are aligned as one: each of them ends with an end of both tokenizers.
    """
    a_ids, b_ids = zip(*pair.encode(texts))
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a_ids, b_ids))
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    a_cuts, b_cuts = common_cuts(a_ends, b_ends)
    a_linked, b_linked = linked_tokens(a_ends, b_ends, a_cuts, b_cuts)

    # a group is written as its ids of one side, then those of the other
    groups = np.arange(len(a_cuts) - 1)
    written = np.empty(len(a) + len(b), dtype=np.int64)
    a_marks, b_marks = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_marks[a_cuts[1:] - 1], b_marks[b_cuts[1:] - 1] = 1, 1
    written[np.arange(len(a)) + b_cuts[np.repeat(groups, np.diff(a_cuts))]] = a + a_marks * len(pair.a_sizes)
    b_names = b + b_marks * len(pair.b_sizes) + 2 * len(pair.a_sizes)
    written[np.arange(len(b)) + a_cuts[np.repeat(groups, np.diff(b_cuts)) + 1]] = b_names
    names, ends = list(map(pair.written.__getitem__, written.tolist())), np.cumsum(n_a + n_b).tolist()
    as_text = ["".join(names[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    owner = np.repeat(np.arange(len(texts)), n_a)
    order = np.argsort(a_linked, kind="stable")
    n_links = np.bincount(owner[a_linked], minlength=len(texts)) if len(a) else np.zeros(len(texts), dtype=np.int64)
    ends = np.cumsum(n_links).tolist()
    linked = np.stack([a[a_linked[order]], b[b_linked[order]]]).astype(np.int32)
    return {
        "n_a": pa.array(n_a, pa.int64()),
        "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(np.bincount(owner[a_cuts[:-1]], minlength=len(texts)) if len(a) else np.zeros(len(texts)), pa.int64()),
        "groups": pa.array(as_text, pa.string()),
        "n_links": pa.array(n_links, pa.int64()),
        "links": pa.array([_packed(linked[:, start:end]) for start, end in zip([0, *ends], ends)], pa.binary()),
    }


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``(row, doc_id, n_a, n_b, n_groups, groups, n_links, links)`` for every row of ``docs``; ``links`` are packed."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # both tokenizers are slow to load
        pair = once_per_worker("tokenizer pair", (definition, model), lambda: TokenizerPair(definition, model))
        row = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, limit=BYTES_AT_ONCE):
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            columns = {"row": rows, "doc_id": batch.column("doc_id"), **align_texts(batch.column("text").to_pylist(), pair)}
            row += batch.num_rows
            yield pa.RecordBatch.from_pydict(columns)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(compute, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, links binary")


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with all their links, each as both ids in one number, and the place of the row that each belongs to."""
    for batch in text_slices(batches, "n_links", LINKS_AT_ONCE, lambda n_links: n_links):
        n_links = batch.column("n_links").to_pylist()
        links = np.concatenate([_unpacked(packed, n) for packed, n in zip(batch.column("links").to_pylist(), n_links)])
        yield batch, np.repeat(np.arange(batch.num_rows), n_links), links


def _distinct(owner: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's different links, and how often it has them."""
    order = np.lexsort((links, owner))
    owner, links = owner[order], links[order]
    first = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (owner[1:] != owner[:-1]))[: len(links)])
    return owner[first], links[first], np.diff(np.append(first, len(links)))


def count_links(aligned: DataFrame) -> DataFrame:
    """``(link, n, best)``: in how many documents two ids are linked, and whether the first id has no more frequent link."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, owner, links in _links(batches):
            found, n = np.unique(_distinct(owner, links)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["link", "n"])

    counts = aligned.select("n_links", "links").mapInArrow(compute, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    counts = counts.withColumn("first", F.shiftright("link", 32))
    top = counts.groupBy("first").agg(F.max("n").alias("top"))
    return counts.join(top, "first").select("link", "n", (F.col("n") == F.col("top")).alias("best"))


def link_tokens(docs: DataFrame, definition: str, model: bytes, groups: Column | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer and ``model`` a sentencepiece model, which puts a
    space before each text; so the first one gets a space too.  ``n_best`` links have the highest support of their
    first id, and ``count_sum`` adds up the support of all.  ``groups`` lists the ids of both, such as
    ``11,12|7;13|8,9``; an expression over that column may be given to keep less of it.

    NULL and empty texts, and those that a tokenizer changes, have no tokens: zeros and an empty string.
    Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    stored = new_run_dir(spark, "tokenizer-links")
    kept = F.col("groups") if groups is None else groups
    align_documents(docs, definition, model).withColumn("groups", kept).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    support = count_links(aligned).checkpoint(eager=True)
    total = support.agg(F.sum("n")).first()[0] or 0
    common = support.where(F.col("n") * COMMON >= total).orderBy("link").toArrow()
    known, counts, best = (common.column(name).to_numpy() for name in ("link", "n", "best"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "times", "n_best", "count_sum", "link"]
        for batch, owner, links in _links(batches):
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[at] == links if len(known) else np.zeros(len(at), dtype=bool)
            of_rows = lambda chosen, values=None: pa.array(np.bincount(owner[chosen], values, minlength=batch.num_rows).astype(np.int64))
            place = at[found]
            sums = [pa.nulls(batch.num_rows, pa.int64()), of_rows(found, best[place]), of_rows(found, counts[place])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, pa.nulls(batch.num_rows, pa.int64())], names)
            rows, rare, times = _distinct(owner[~found], links[~found])
            nothing = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows)), pa.array(times), nothing, nothing, pa.array(rare)], names)

    fields = "row long, times long, n_best long, count_sum long, link long"
    sums = aligned.select("row", "n_links", "links").mapInArrow(compute, fields).checkpoint(eager=True)
    rare = sums.where("link IS NOT NULL").join(support.where(F.col("n") * COMMON < total), "link")
    rare = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = sums.where("link IS NULL").select("row", "n_best", "count_sum").union(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
