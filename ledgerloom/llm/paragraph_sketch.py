"""Differences between versions of a text by invertible Bloom lookup sketches of its paragraphs.

A text is a set of digests of its paragraphs, cut into pieces of a few words.  Its sketch hashes every digest into one cell of each of three tables; a cell
holds the number of its digests, their XOR and the XOR of their check hashes.  Subtracting
two sketches cancels what both texts share.  A cell left with one digest reveals it,
and taking that digest out of its other cells reveals more, until the
differing paragraphs are recovered.  A pair that gets stuck is tried again with larger sketches.

All steps are joins, groupings and built-in functions.  The cells of a pair are grouped
where its digests lie, so peeling moves no data between tasks.  What a caller wants to keep with a pair
travels as one row beside the cells, so that a pair's texts are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir

# in scripts without spaces (Thai, Lao, Burmese, Khmer, Japanese and Chinese) each character counts as a word
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
SPACE = r"[^\S\n]"
WORD = rf"{SPACE}*+(?:[!-~]++|[^\s!-~{UNSPACED}]++)++"
# A piece ends at the first word from the sixth on whose last character is one of these, so the words decide where, and
# an edit moves only the ends near it.  Without such a word it ends after sixteen.
LAST = r"[dest\p{P}]"
PIECE = rf"(?:{WORD}){{6,16}}?(?<={LAST})|(?:{WORD}){{1,16}}+|{SPACE}*+[{UNSPACED}]{{1,8}}+\p{{P}}*+|{SPACE}++"
TABLES = 3
ROUNDS = 4
CELLS_PER_DIGEST = 8  # in each table; few digests share a cell then, so few rounds peel them all
FINGERPRINT_CELLS = 12
SPARE_CELLS = 256  # so that few small pairs have digests that share all their cells
NOTE, FOUND = -2, -1  # in place of a cell: what is kept with a pair, and recovered digests


def paragraph_digests(text: Column) -> Column:
    """The set of 64-bit digests of a text's paragraphs, cut into pieces of a few words; empty for NULL and for empty texts."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def _place(digest: Column, table: Column | int, size: Column | int) -> Column:
    """The digest's cell in one of the tables, counted through all tables."""
    table = F.lit(table) if isinstance(table, int) else table
    size = F.lit(size) if isinstance(size, int) else size
    return table * size + F.pmod(F.xxhash64(digest, table, size), size)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def fingerprint(digests: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """A small sketch as text: number and XOR of the digests of each cell, in hexadecimal."""
    size = cells // TABLES

    def cell(table: int, at: int) -> Column:
        # each table reads its cells from bits of its own
        own = F.filter(digests, lambda d: F.pmod(F.shiftright(d, 16 * table), F.lit(size)) == at)
        mixed = F.aggregate(own, F.lit(0).cast("long"), lambda sofar, d: sofar.bitwiseXOR(d))
        return F.concat(F.size(own).cast("string"), F.lit(":"), F.hex(mixed))

    return F.lower(F.concat_ws(" ", *[cell(table, at) for table in range(TABLES) for at in range(size)]))


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Cells, and digests recovered so far, of which equal ones are added up; empty cells go."""
    sums = [F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")]
    return rows.groupBy(*keys, "size", "cell", "recovered", "note").agg(*sums).where("cell < 0 OR n != 0 OR digest != 0 OR check != 0")


def _peeled(cells: DataFrame, table: int, keys: list[str], counted: bool) -> DataFrame:
    """``cells`` after taking out every digest that is alone in its cell of ``table``."""
    digest, size, n, none = F.col("digest"), F.col("size"), F.col("n"), F.lit(0).cast("long")

    def row(cell: Column, recovered: Column, n: Column) -> Column:
        rest = [F.col("digest"), F.col("check")]
        return F.struct(cell.cast("long").alias("cell"), recovered.alias("recovered"), n.alias("n"), *rest)

    here = (F.col("cell") >= table * size) & (F.col("cell") < (table + 1) * size)
    alone = here & (F.abs(n) == 1) & (F.col("check") == _check(digest))
    # only counts are wanted: all recovered digests of a pair are one row
    found = row(F.lit(FOUND), none, F.abs(n)) if counted else row(F.lit(FOUND), digest, n)
    others = [row(_place(digest, t, size), none, -n) for t in range(TABLES) if t != table]
    same = F.array(row(F.col("cell"), F.col("recovered"), n))
    moved = cells.select(*keys, "size", "note", F.explode(F.when(alone, F.array(found, *others)).otherwise(same)).alias("r"))
    return _summed(moved.select(*keys, "size", "note", "r.*"), keys)


def _attempt(pairs: DataFrame, keys: list[str], growth: int, found: list[Column], counted: bool) -> DataFrame:
    """``found`` and ``stuck`` for all pairs, with sketches ``growth`` times the usual size."""
    signed = lambda side, sign: F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(sign).alias("n")))
    both = F.size("ours") + F.size("theirs")
    # a row without a digest stands for the pair itself
    whole = F.array(F.struct(F.lit(None).cast("long").alias("digest"), both.alias("n")))
    digests = pairs.select(
        *keys,
        # so many cells that peeling ends within ROUNDS if the texts share nothing; empty cells take no space
        F.ceil((CELLS_PER_DIGEST * both + SPARE_CELLS) * growth).alias("size"),
        "note",
        F.explode(F.concat(whole, signed("ours", 1), signed("theirs", -1))).alias("d"),
    )
    is_pair = F.col("digest").isNull()
    tables = F.when(is_pair, F.array(F.lit(NOTE))).otherwise(F.array(*map(F.lit, range(TABLES))))
    cells = digests.select(*keys, "size", "note", "d.*").select("*", F.explode(tables).alias("table"))
    cells = cells.select(
        *keys,
        "size",
        F.when(is_pair, F.lit(NOTE)).otherwise(_place(F.col("digest"), F.col("table"), F.col("size"))).cast("long").alias("cell"),
        F.lit(0).cast("long").alias("recovered"),
        F.when(is_pair, F.col("note")).alias("note"),
        F.col("n").cast("long").alias("n"),
        "digest",
        _check(F.col("digest")).alias("check"),
    )
    left = reduce(lambda cells, i: _peeled(cells, i % TABLES, keys, counted), range(ROUNDS), _summed(cells, keys))
    return left.groupBy(*keys).agg(*found, F.max(F.col("cell") >= 0).alias("stuck"))


def _recovered(pairs: DataFrame, keys: list[str] | None, found: list[Column], counted: bool) -> DataFrame:
    """``found`` over what is recovered of each pair; those that get stuck are tried again with twice the size."""
    ensure_checkpoint_dir(pairs.sparkSession)
    if keys is None:
        keys, pairs = ["pair"], pairs.select("pair", "ours", "theirs").repartition("pair")
    if "note" not in pairs.columns:
        pairs = pairs.withColumn("note", F.lit(None).cast("string"))
    done, growth = [], 1
    while True:
        tried = _attempt(pairs, keys, growth, found, counted).checkpoint(eager=True)
        done.append(tried.where("NOT stuck").drop("stuck"))
        stuck = tried.where("stuck").select(*keys)
        if stuck.limit(1).count() == 0:
            return reduce(DataFrame.union, done)
        # the first key alone comes first: it can filter before the pairs are put together
        pairs = pairs.join(stuck.select(keys[0]).distinct(), keys[0], "left_semi").join(stuck, keys, "left_semi")
        growth *= 2


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """``(pair, only_ours, only_theirs)`` for each pair of versions that differ.

    ``pairs`` has a unique ``pair`` and the digest sets ``ours`` and ``theirs`` (see :func:`paragraph_digests`).
    Pairs with equal sets give no row.
    """
    only = lambda sign: F.array_sort(F.collect_list(F.when((F.col("cell") == FOUND) & (F.col("n") == sign), F.col("digest"))))
    found = _recovered(pairs, None, [only(1).alias("only_ours"), only(-1).alias("only_theirs")], counted=False)
    return found.where("size(only_ours) + size(only_theirs) > 0")


def likeness(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(pair, likeness)`` for every row of ``pairs``: shared paragraphs over all paragraphs of both, 1 if neither has any.

    Other ``keys`` than ``pair`` may name a pair.  Its rows then stay where they are if they are partitioned by one of the keys, and
    a column ``note`` is kept with the result.
    """
    counts = [F.coalesce(F.sum(F.when(F.col("cell") == place, F.col("n"))), F.lit(0)).alias(name) for place, name in ((NOTE, "both"), (FOUND, "differing"))]
    notes = [F.first("note", ignorenulls=True).alias("note")] if keys else []
    found = _recovered(pairs, keys, counts + notes, counted=True)
    both, differing = F.col("both"), F.col("differing")
    share = F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))
    return found.select(*(keys or ["pair"]), share.alias("likeness"), *(["note"] if keys else []))
