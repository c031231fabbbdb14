"""Remove lines that repeat an earlier line up to a few edits, with built-in functions only.

Two lines are one edit apart exactly if they share a deletion variant: the same text before and
after a gap from which each has lost at most one character. Variants are joined by their hash. All
lines of one variant are close to each other, so each is compared with the earliest one only.

A line has as many variants as characters, and nearly all meet no partner. They are therefore
opened up in steps, with a gap of half the line, of a block, and of one character. A gap is only
narrowed if another line has the same text around it, which loses no match.

Each further edit is marked in advance, in every possible place, by a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    log2,
    md5,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardlens.llm.documents import (
    has_word,
    deduplicate_by_id,
    shuffle_cleanup,
    store,
    select_texts,
)
from wardlens.operators.scaling import join_lookup

_EDIT_MARKER = "\n"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 12
) -> DataFrame:
    """The documents without the lines that an earlier line is at most ``max_edits`` away from.

    Lines end at line feeds and are ordered by ``doc_id``, then position. They are judged on the
    input. An edit inserts, deletes or replaces a character. Lines of fewer than ``min_chars``
    characters match only their exact copies, and lines without a word always stay. Every edit
    beyond the first multiplies the work by twice the length of a line.

    Returns all columns, with the remaining ``text``, and ``n_lines_removed``, which replaces a
    column of that name. A null text stays null; one that loses all lines becomes empty. Ids are
    read as in ``identified``. Long lines are compared whole, and no rows give no rows.
    """
    docs = deduplicate_by_id(docs).drop("n_lines_removed")
    with shuffle_cleanup(docs.sparkSession):
        firsts = store(_first_occurrences(select_texts(docs), max_edits, min_chars))
        if max_edits:
            firsts = join_lookup(
                firsts.drop("halves"),
                _find_near_duplicate_lines(select_texts(docs), firsts, max_edits),
                "line_id",
                "left_anti",
                ["line_id"],
            )
    kept = firsts.groupBy("doc_id").agg(collect_list("line_no").alias("kept"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    return _rebuild_text(rows.join(kept.hint("merge"), "doc_id", "left"))


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once even if a loop inside ``use`` reads it."""
    return transform(array(value), use)[0]


def _first_occurrences(corpus: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The earliest place of each distinct line, with the keys of its halves. Texts stay behind."""
    line = col("line")
    halves = flatten(transform(_marked_variants(line, max_edits - 1), _half_keys))
    return (
        corpus.select(
            "doc_id", posexplode(_split_lines("text")).alias("line_no", "line")
        )
        .filter(has_word(line))
        .select(
            unhex(md5(line)).alias("line_id"),
            struct(
                "doc_id",
                "line_no",
                when(lit(max_edits > 0) & (length(line) >= min_chars), halves).alias(
                    "halves"
                ),
            ).alias("place"),
        )
        .groupBy("line_id")
        .agg(F.min("place").alias("place"))
        .select("line_id", "place.*")
    )


def _marked_variants(line: Column, n_marks: int) -> Column:
    """All ways to put that many marks into the line, each between characters or in place of one."""

    def mark_once(text: Column) -> Column:
        return flatten(
            transform(
                sequence(lit(0), length(text)),
                lambda at: array(
                    *(overlay(text, lit(_EDIT_MARKER), at + 1, lost) for lost in (0, 1))
                ),
            )
        )

    patterns = array(line)
    for _ in range(n_marks):
        patterns = array_distinct(flatten(transform(patterns, mark_once)))
    return patterns


def _gap_context(
    text: Column, size: Column, start: Column, end: Column
) -> list[Column]:
    """What a variant of ``size`` characters keeps of ``text`` around a gap over that range."""
    return [size, start, left(text, start), right(text, size - end)]


def _half_keys(pattern: Column) -> Column:
    keys = []
    for size in (length(pattern), length(pattern) - 1):
        middle = shiftright(size, 1)
        for start, end in ((lit(0), middle), (middle, size)):
            keys.append(xxhash64(*_gap_context(pattern, size, start, end)))
    return array(*keys)


def _find_near_duplicate_lines(
    corpus: DataFrame, firsts: DataFrame, max_edits: int
) -> DataFrame:
    """The ``line_id`` of the distinct lines that have an earlier one within the bound."""
    suspects = store(_find_candidate_lines(corpus, firsts))
    variants = _hash_deletion_variants(
        _filter_shared_keys(_block_gaps(suspects, max_edits))
    )
    earliest = (
        variants.groupBy("key")
        .agg(
            expr("min(struct(doc_id, line_no, line_id)) AS place"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select("key", col("place.line_id").alias("earlier_id"))
    )
    pairs = store(
        join_lookup(
            variants.select("key", "line_id"), earliest, "key", spread_by=["line_id"]
        )
        .filter("line_id != earlier_id")
        .select("line_id", "earlier_id")
        .distinct()
    )
    earlier = suspects.selectExpr("line_id AS earlier_id", "line AS earlier")
    return (
        join_lookup(pairs, earlier, "earlier_id", spread_by=["line_id"])
        .join(suspects.select("line_id", "line"), "line_id")
        .filter(is_within_edit_distance(col("line"), col("earlier"), max_edits))
        .select("line_id")
    )


def _filter_shared_keys(keyed: DataFrame) -> DataFrame:
    """The rows whose ``key`` also occurs in another line."""
    places = [F.min(name) != F.max(name) for name in ("doc_id", "line_no")]
    shared = (
        keyed.groupBy("key")
        .agg((places[0] | places[1]).alias("shared"))
        .filter("shared")
    )
    return join_lookup(keyed, shared.select("key"), "key", "left_semi", ["line_id"])


def _find_candidate_lines(corpus: DataFrame, firsts: DataFrame) -> DataFrame:
    """The distinct lines that share a half with another one, now with their text."""
    halves = firsts.select(
        "line_id", "doc_id", "line_no", explode("halves").alias("key")
    )
    wanted = (
        _filter_shared_keys(halves)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("wanted"))
    )
    picked = _let(
        _split_lines("text"),
        lambda lines: transform(
            "wanted", lambda at: struct(at.alias("line_no"), lines[at].alias("line"))
        ),
    )
    return (
        join_lookup(corpus, wanted, "doc_id", spread_by=["doc_id"])
        .select("doc_id", inline(picked))
        .withColumn("line_id", unhex(md5("line")))
    )


def _block_gaps(suspects: DataFrame, max_edits: int) -> DataFrame:
    """A row for each block of about the square root of a line's length, keyed by all around it.

    ``inside`` is the text in the gap, of which a variant keeps ``size`` characters.
    """
    pattern = col("pattern")
    size = col("size")
    start = col("start")
    width = sqrt(size).cast("int") + 1
    end = least(start + width, size)
    return (
        suspects.withColumn(
            "pattern", explode(_marked_variants(col("line"), max_edits - 1))
        )
        .withColumn("lost", explode(array(lit(0), lit(1))))
        .withColumn("size", length(pattern) - col("lost"))
        .withColumn(
            "start", explode(sequence(lit(0), greatest(size - 1, lit(0)), width))
        )
        .select(
            "line_id",
            "doc_id",
            "line_no",
            xxhash64(*_gap_context(pattern, size, start, end)).alias("key"),
            substring(pattern, start + 1, end - start + col("lost")).alias("inside"),
            (end - start).alias("size"),
        )
    )


def _hash_deletion_variants(gaps: DataFrame) -> DataFrame:
    """The hashed deletion variants within each of the remaining gaps."""
    at = col("at")
    key = xxhash64("key", *_gap_context(col("inside"), col("size"), at, at))
    return store(
        gaps.withColumn("at", explode(sequence(lit(0), "size"))).select(
            "line_id", "doc_id", "line_no", key.alias("key")
        )
    )


def is_within_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Whether the Levenshtein distance is within the bound.

    The common start and end are found by bisection and set aside, which keeps long lines cheap.
    """
    shorter = least(length(first), length(second))
    steps = transform(
        sequence(log2(shorter + 1).cast("int"), lit(0)),
        lambda bit: F.pow(2, bit).cast("int"),
    )

    def common(side, at_most: Column) -> Column:
        def widen(known: Column, step: Column) -> Column:
            size = known + step
            agree = (size <= at_most) & (side(first, size) == side(second, size))
            return when(agree, size).otherwise(known)

        return aggregate(steps, lit(0), widen)

    def distance(head: Column, tail: Column) -> Column:
        cores = (
            substring(s, head + 1, length(s) - head - tail) for s in (first, second)
        )
        return levenshtein(*cores, max_edits)

    return (
        _let(
            common(left, shorter),
            lambda head: _let(
                common(right, shorter - head), lambda tail: distance(head, tail)
            ),
        )
        >= 0
    )


def _rebuild_text(rows: DataFrame) -> DataFrame:
    """Unpack ``row`` with only the blank lines of its text and those listed in ``kept``."""

    def remaining(lines: Column) -> Column:
        numbers = sequence(lit(0), array_size(lines) - 1)
        blank = F.filter(numbers, lambda at: ~has_word(lines[at]))
        staying = sort_array(concat(blank, coalesce("kept", array())))
        return _let(
            staying,
            lambda staying: struct(
                array_join(transform(staying, lambda at: lines[at]), "\n").alias(
                    "text"
                ),
                coalesce(array_size(lines) - array_size(staying), lit(0)).alias(
                    "n_removed"
                ),
            ),
        )

    return (
        rows.select(
            "row", inline(transform(array(_split_lines("row.text")), remaining))
        )
        .withColumn("row", col("row").withField("text", col("text")))
        .select("row.*", col("n_removed").cast("long").alias("n_lines_removed"))
    )
