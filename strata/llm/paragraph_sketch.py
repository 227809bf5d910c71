"""Document fingerprints that tell which paragraphs differ between two versions.

Texts are cut into lines, and lines after words that a hash picks, so that a change
spoils only the pieces around it. A fingerprint is made of invertible Bloom lookup
tables: pieces are dealt into sections, about twelve each, and within a section every
distinct piece's digest is combined by exclusive or into one cell of each of three
tables. Combining the
cells of two fingerprints cancels the paragraphs they share. A cell with one digest
left shows it by its check bits; taking that digest out of its other cells frees
further ones, until all differing digests are recovered. If too many differ for the
tables, they are built again at twice the size.

Sections keep the work in step with the length of a text. A returned fingerprint has room
for all pieces of its text, so the pieces, and with them the likeness of any two texts, can
be recovered from fingerprints alone.

Everything is column expressions over arrays of digests.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import with_previous
from strata.sources.tables import checkpointed, read_table

CHECK_BITS = 24
SMALLEST = 8
PER_SECTION = 12
WORDS_PER_PIECE = 48


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct non-empty pieces; the low bits check the others. A piece
    ends with a line or, every 48 words or so, after a word whose hash says so."""
    check = F.lit((1 << CHECK_BITS) - 1)
    words = F.split(F.coalesce(text, F.lit("")), " ")
    ended = F.transform(words, lambda w: F.when(F.pmod(F.hash(w), F.lit(WORDS_PER_PIECE)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    pieces = F.filter(F.split(F.array_join(ended, " "), "\n"), lambda piece: piece != "")
    keys = F.transform(pieces, lambda piece: F.xxhash64(piece).bitwiseAND(F.lit(-1 << CHECK_BITS)))
    return F.array_distinct(F.transform(keys, lambda key: key.bitwiseOR(F.xxhash64(key).bitwiseAND(check))))


def _section(digest: Column, sections: Column) -> Column:
    return F.pmod(F.hash(digest), sections)


def _places(digest: Column, size: int | Column) -> list[Column]:
    """The digest's cell in each of the three tables, numbered through."""
    spread = F.xxhash64(digest, F.lit(size))
    return [F.shiftrightunsigned(spread, 21 * t).bitwiseAND(F.lit(size - 1)) + t * size for t in range(3)]


def _toggled(cells: Column, digests: Column, size: int | Column) -> Column:
    """The cells after putting in, or taking out, each digest."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("d"), F.array(*_places(d, size)).alias("at")))

    def filled(placed: Column) -> Column:
        def cell(value: Column, number: Column) -> Column:
            table = F.floor(number / size).cast("int")
            here = F.filter(placed, lambda p: F.get(p["at"], table) == number)
            return F.aggregate(here, value, lambda x, p: x.bitwiseXOR(p["d"]))

        return F.transform(cells, cell)

    # The one-element array keeps the places, so that they are worked out once.
    return F.get(F.transform(F.array(placed), filled), F.lit(0))


def sketch(digests: Column, size: int | Column = SMALLEST) -> Column:
    """Cells of the three tables of ``size`` (a power of two) cells each."""
    return _toggled(F.array_repeat(F.lit(0).cast("long"), 3 * size), digests, size)


def recovered(cells: Column, size: int) -> Column:
    """``(cells, found)`` after peeling: the digests found, and cells that are all
    zero if these are all there were."""
    check = F.lit((1 << CHECK_BITS) - 1)

    def single(value: Column, number: Column) -> Column:
        key = value.bitwiseAND(F.lit(-1 << CHECK_BITS))
        valid = F.xxhash64(key).bitwiseAND(check) == value.bitwiseAND(check)
        return (value != 0) & valid & F.array_contains(F.array(*_places(value, size)), number.cast("long"))

    def peel(state: Column, _: Column) -> Column:
        # The inner fold holds the single digests, so that they are looked for once.
        pure = F.array_distinct(F.filter(state["cells"], single))
        after = F.transform(
            F.array(pure),
            lambda p: F.when(F.size(p) == 0, state).otherwise(
                F.struct(_toggled(state["cells"], p, size).alias("cells"), F.concat(state["found"], p).alias("found"))
            ),
        )
        return F.get(after, F.lit(0))

    start = F.struct(cells.alias("cells"), F.array().cast("array<long>").alias("found"))
    rounds = 8 + 2 * size.bit_length()
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, peel)


def _peeled(rows: DataFrame, cells: Callable[[int], Column]) -> list[tuple[DataFrame, int]]:
    """``rows`` with ``found``, the digests recovered from their ``cells`` at a table
    size; in parts, each with the least size at which all of its rows can be recovered."""

    def whole(peeled: Column) -> Column:
        return F.when(F.forall(peeled["cells"], lambda x: x == 0), peeled["found"])

    waiting, done, size = rows, [], SMALLEST
    while True:
        # The one-element array keeps what was peeled, so that it is worked out once.
        found = F.get(F.transform(F.array(recovered(cells(size), size)), whole), F.lit(0))
        tried = checkpointed(waiting.withColumn("found", found))
        done.append((tried.where("found IS NOT NULL"), size))
        waiting = tried.where("found IS NULL").drop("found")
        if waiting.isEmpty():
            return done
        size *= 2


def differing_digests(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with ``found``, the paragraph digests in one of the arrays ``a`` and
    ``b`` but not in the other. Other columns stay."""

    def difference(size: int) -> Column:
        return F.zip_with(sketch(F.col(a), size), sketch(F.col(b), size), lambda x, y: x.bitwiseXOR(y))

    return reduce(DataFrame.unionByName, [part for part, _ in _peeled(pairs, difference)])


def likeness(pairs: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """``keys`` and ``likeness``, the shared part of all paragraph digests in the arrays
    ``a`` and ``b``, for each row of ``pairs`` with a digest. ``keys`` tell rows apart."""
    sections = F.ceil((F.size(a) + F.size(b)) / PER_SECTION)

    def side(digests: str, first: bool) -> Column:
        return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(first).alias("first")))

    each = pairs.select(*keys, sections.alias("sections"), F.explode(F.concat(side(a, True), side(b, False))).alias("d"))
    each = each.select(*keys, "d.*", _section(F.col("d.digest"), F.col("sections")).alias("section"))
    dealt = each.groupBy(*keys, "section").agg(
        F.collect_list(F.when(F.col("first"), F.col("digest"))).alias("a"), F.collect_list(F.when(~F.col("first"), F.col("digest"))).alias("b")
    )
    compared = differing_digests(dealt, "a", "b")
    both, differ = F.sum(F.size("a") + F.size("b")), F.sum(F.size("found"))
    return compared.groupBy(*keys).agg(((both - differ) / (both + differ)).alias("likeness"))


def fingerprints(texts: DataFrame, keys: list[str], digests: str) -> DataFrame:
    """``keys`` and ``fingerprint`` of each row with a digest: the number of digests and the
    cells of its sections in order, in hexadecimal. ``keys`` tell rows apart. Every section
    is large enough to recover its digests, so equal texts have equal fingerprints."""
    sections = F.ceil(F.size(digests) / PER_SECTION)
    each = texts.select(*keys, F.size(digests).alias("n"), sections.alias("sections"), F.explode(digests).alias("digest"))
    dealt = each.groupBy(*keys, "n", _section(F.col("digest"), F.col("sections")).alias("section")).agg(F.collect_list("digest").alias("digests"))

    def sized(part: DataFrame, size: int) -> DataFrame:
        return part.select(*keys, "n", F.struct("section", F.lit(size).alias("size"), "digests").alias("part"))

    def written(part: Column) -> Column:
        cells = F.transform(sketch(part["digests"], part["size"]), lambda cell: F.lpad(F.hex(cell), 16, "0"))
        return F.concat(part["section"].cast("string"), F.lit("="), F.array_join(cells, ""))

    # Cells take several times the room of their digests, so they are written last.
    parts = reduce(DataFrame.unionByName, [sized(*p) for p in _peeled(dealt, lambda size: sketch(F.col("digests"), size))])
    whole = parts.groupBy(*keys).agg(F.max("n").cast("string").alias("n"), F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(*keys, F.concat_ws(":", "n", F.array_join(F.transform("parts", written), ":")).alias("fingerprint"))


def with_next(docs: DataFrame, key: str) -> DataFrame:
    """``docs(key, text)`` with ``n_chars``, ``edited`` (the second half of the text
    replaced by as much of the start of the next one) and ``next``, the next text's
    paragraph digests. The next row has the next smaller integer ``key``; after the smallest
    comes the largest. A row without a key is followed by an empty text. Of rows that share
    a key, that with the smallest start is next.

    Keys alone are put in order. A text travels to the row before it only as far as that row
    takes it over."""
    n_chars = F.length("text").cast("long")
    keyed = docs.select(key, "text").where(F.col(key).isNotNull())
    takes = keyed.groupBy(F.col(key).alias("taker")).agg(F.max(F.floor(n_chars / 2)).alias("half"))
    in_order = with_previous(takes, [], ["taker"], ["taker"])
    last = takes.agg(F.max("taker")).first()[0]
    after = in_order.select("taker", "half", F.coalesce("previous_taker", F.lit(last)).alias(key))
    start = F.substring("text", F.lit(1), F.col("half").cast("int"))
    # Both joins take the same columns of the same rows, so Spark shuffles the texts once.
    given = keyed.join(after, key).select("taker", F.struct(start.alias("start"), paragraph_digests(F.col("text")).alias("next")).alias("given"))
    given = given.groupBy(F.col("taker").alias(key)).agg(F.min("given").alias("given"))
    half = F.floor(n_chars / 2).cast("int")
    own = F.substring("text", F.lit(1), F.length("text") - half)
    taken = F.coalesce(F.substring("given.start", F.lit(1), half), F.lit(""))
    nothing = F.array().cast("array<long>")
    followed = keyed.join(given, key, "left").select(
        key, "text", n_chars.alias("n_chars"), F.concat(own, taken).alias("edited"), F.coalesce("given.next", nothing).alias("next")
    )
    alone = docs.where(F.col(key).isNull()).select(key, "text", n_chars.alias("n_chars"), own.alias("edited"), nothing.alias("next"))
    return followed.unionByName(alone)


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and that of an edited version, whose second half
    is the start of the next document, with the likeness of the fingerprint to those
    of the edited version and of the next document. A document without an id is
    followed by an empty one. Repeated rows stay; an empty table gives an empty one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digested = checkpointed(
        with_next(docs, "doc_id").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            paragraph_digests(F.col("text")).alias("own"),
            paragraph_digests(F.col("edited")).alias("edited"),
            "next",
        )
    )

    def each(*names: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).alias("digests")) for n in names])).alias("text")

    pairs = digested.select("row", "own", each("edited", "next")).select("row", "text.kind", "own", F.col("text.digests").alias("other"))
    near = likeness(pairs, ["row", "kind"], "own", "other").groupBy("row").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("likeness"))).alias(f"near_{kind}") for kind in ("edited", "next")]
    )
    found = digested.select("row", "doc_id", "n_chars", "edited_sha256").join(near, "row", "left")
    for digests, name in (("own", "fingerprint"), ("edited", "edited_fingerprint")):
        found = found.join(fingerprints(digested, ["row"], digests).withColumnRenamed("fingerprint", name), "row", "left")
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *[F.coalesce(c, F.lit("0")).alias(c) for c in ("fingerprint", "edited_fingerprint")],
        *[F.coalesce(c, F.lit(1.0)).alias(c) for c in ("near_edited", "near_next")],
    )
