"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A paragraph (a line with text) is hashed to a wide vector of numbers, and a
document's fingerprint is the sum of its paragraphs' vectors modulo a power of
two.  Sums do not depend on order, and a paragraph is inserted or deleted by
adding or subtracting its vector (:func:`combine`), without the other text.

The vector has two parts.  ``IDENTITY`` components are uniform hashes of the
whole paragraph and tell different multisets of paragraphs apart.  The other
components count, for each of ``DIMENSIONS`` hash bits, in how many of the
paragraph's clauses the bit is set; two counters share one 62-bit word,
which is enough for the clauses of any text that fits into a row.
For two documents, the squared distance of these counters estimates how many
clauses only one of them holds, which gives :func:`likeness`.

Null text counts as empty; an empty text has the fingerprint of no paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = 4  # uniform 62-bit components for equality
SEEDS = 2  # hashes of each clause
LANES = 31  # words of counters for each hash
FIELDS = 2  # counters in a word
FIELD_MASK = (1 << LANES) - 1
LOWEST_BITS = sum(1 << (LANES * field) for field in range(FIELDS))
DIMENSIONS = SEEDS * LANES * FIELDS
WORD_MASK = (1 << 62) - 1
CLAUSE_END = r"(?<=[.,;:!?|]) +"


def _sum(values: Column, term) -> Column:
    """The sum of ``term(value)`` modulo 2**62."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: (total + term(value)).bitwiseAND(WORD_MASK))


def _hash_with(seed: int):
    return lambda value: F.xxhash64(F.lit(seed), value)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text`` as an array of longs.

    The last component is the number of clauses.
    """
    paragraphs = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.trim(line) != "")
    hashed = df.withColumn("_paragraphs", paragraphs).withColumn(
        "_clauses", F.flatten(F.transform("_paragraphs", lambda line: F.split(line, CLAUSE_END)))
    )
    for seed in range(SEEDS):
        hashed = hashed.withColumn(f"_bits{seed}", F.transform("_clauses", _hash_with(seed)))
    identity = [
        _sum(F.col("_paragraphs"), lambda line, k=k: F.xxhash64(F.lit(SEEDS + k), line).bitwiseAND(WORD_MASK))
        for k in range(IDENTITY)
    ]
    counters = [
        _sum(F.col(f"_bits{seed}"), lambda bits, lane=lane: F.shiftrightunsigned(bits, lane).bitwiseAND(LOWEST_BITS))
        for seed in range(SEEDS)
        for lane in range(LANES)
    ]
    vector = F.array(*identity, *counters, F.size("_clauses").cast("long"))
    return hashed.withColumn(name, vector).drop("_paragraphs", "_clauses", *[f"_bits{s}" for s in range(SEEDS)])


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``right``."""
    return F.zip_with(left, right, lambda a, b: (a + sign * b).bitwiseAND(WORD_MASK))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of clauses that two fingerprinted texts have in common, 0 to 1.

    Equal fingerprints give exactly 1; the error is about ``1 / sqrt(DIMENSIONS)``.
    """
    def bit_total(vector: Column, field: int) -> Column:
        return F.transform(
            F.slice(vector, IDENTITY + 1, LANES * SEEDS),
            lambda word: F.shiftrightunsigned(word, LANES * field).bitwiseAND(FIELD_MASK),
        )

    left_size, right_size = (F.element_at(v, -1).cast("double") for v in (left, right))
    # With signs +1 and -1 for a set and a clear bit, a counter c of n clauses stands for 2c - n.
    squares = [
        F.aggregate(
            F.zip_with(bit_total(left, f), bit_total(right, f), lambda a, b: F.pow(2 * (a - b) - left_size + right_size, 2.0)),
            F.lit(0.0),
            lambda total, square: total + square,
        )
        for f in range(FIELDS)
    ]
    different = sum(squares[1:], squares[0]) / DIMENSIONS
    shared = F.lit(1.0) - F.try_divide(different, left_size + right_size)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))


def as_text(vector: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal words."""
    return F.array_join(F.transform(vector, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")), "")


def with_next(docs: DataFrame, values: str) -> DataFrame:
    """Add ``next``: column ``values`` of the document with the next smaller id.

    The smallest id is followed by the largest.  The ids are cut into ranges at
    exact ids of the table, one range per shuffle partition, and each range is
    sorted by itself.  The document that opens a range is also sent to the
    range before it as its last row, so that no row needs another range.
    Rows that share an id follow each other in the order of ``values``; rows
    without an id come last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    inner, largest = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges), F.max("doc_id")).first()
    cuts = sorted({*(inner or []), largest} - {None})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    last = max(len(cuts) - 1, 0)
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.least(F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id"))), F.lit(last))
    )
    opens = F.coalesce(F.array_contains(bounds, F.col("doc_id")), F.lit(False))
    before = F.when(F.col("_own") == last, 0).otherwise(F.col("_own") + 1)
    placed = docs.withColumn("_own", own).withColumn(
        "_place",
        F.explode(F.when(opens, F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("borrowed")),
                                        F.struct(before.alias("range"), F.lit(True).alias("borrowed"))))
                  .otherwise(F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("borrowed"))))),
    )
    order = Window.partitionBy("_place.range").orderBy("_place.borrowed", F.desc("doc_id"), values)
    return (
        placed.withColumn("next", F.lead(values).over(order))
        .where(~F.col("_place.borrowed"))
        .withColumn("next", F.coalesce("next", values))
        .drop("_own", "_place")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and an edited text whose second half comes from the next document."""
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = with_fingerprint(own, "text", "vector").select("doc_id", F.struct("text", "vector").alias("own"))
    n_chars = F.length("own.text")
    replaced = F.floor(n_chars / 2).cast("int")
    edited = with_next(hashed, "own").withColumn(
        "edited",
        F.concat(F.substring("own.text", F.lit(1), n_chars - replaced), F.substring("next.text", F.lit(1), replaced)),
    )
    return with_fingerprint(edited, "edited", "vector").select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own.vector")).alias("fingerprint"),
        as_text(F.col("vector")).alias("edited_fingerprint"),
        likeness(F.col("own.vector"), F.col("vector")).alias("near_edited"),
        likeness(F.col("own.vector"), F.col("next.vector")).alias("near_next"),
    )
