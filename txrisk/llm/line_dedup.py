"""Remove near-duplicate lines using an exact set-similarity join on their words.

Exact duplicates are removed first, so per-word processing runs once per distinct line. Each line's
words are sorted by ascending frequency. Similar lines must share a word near the start of that
order (prefix filter), have similar sizes (length filter), and have enough words remaining after
the shared one (positional filter; Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). A parity bitmap prunes most other pairs without reading their text, and the rest
are verified against the actual words. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.frames import (
    nest_extra_columns,
    filter_by_ids,
    save,
    saved,
    select_texts,
    unnest_extra_columns,
)
from txrisk.operators.skew import Salting
from txrisk.session import settings

COUNTER_BITS = 21
CANDIDATE_SLICES = 16
# Lines with at least this many words use 128 parity bits, as 64 give too many false positives.
LONG_LINE_THRESHOLD = 64
# A task sees far more distinct hashes than the fast hash map or a Parquet dictionary usually holds.
HIGH_CARDINALITY_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}
OTHER_WHITESPACE = "\t\x0b\f\r"
LINE_KEY = ["doc_id", "line_no"]
ENTRY_COLUMNS = [*LINE_KEY, "size", "parity", "half_parity", "position"]
IS_LATER_SQL = "(a.doc_id > b.doc_id OR a.doc_id = b.doc_id AND a.line_no > b.line_no)"


def _normalize_whitespace(text: Column) -> Column:
    """Replace ``OTHER_WHITESPACE`` with spaces, after a cheap check that any is present."""
    normalized = text
    has_other_whitespace = F.lit(False)
    for separator in map(F.lit, OTHER_WHITESPACE):
        normalized = F.replace(normalized, separator, F.lit(" "))
        has_other_whitespace |= text.contains(separator)
    return F.when(has_other_whitespace, normalized).otherwise(text)


def _split_words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _counter_index(word_hash: Column, counter_bits: int) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - counter_bits)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with the key of its first occurrence."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n"))).toDF(
        *LINE_KEY, "line"
    )
    non_blank = lines.filter(F.ltrim("line", F.lit(f" {OTHER_WHITESPACE}")) != "")
    # The aggregation sorts by its grouping keys, so a leading hash avoids string comparisons.
    deduped = non_blank.groupBy(F.xxhash64("line"), "line").agg(
        F.min(F.struct(*LINE_KEY)).alias("first")
    )
    return deduped.select("first.*", _normalize_whitespace(F.col("line")).alias("line"))


def _frequency_levels(lines: DataFrame, counter_bits: int) -> Column:
    """Return log-scaled word frequencies over all distinct lines, as one byte per counter.

    All words are counted in a fixed number of hashed counters so the array fits in each task's
    memory. Collisions overestimate frequencies, which may add candidates but never misses a match:
    the filters are valid under any word ordering shared by all lines.
    """
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    counts = words.groupBy(
        _counter_index(F.xxhash64("word"), counter_bits).alias("counter")
    ).count()
    packed = counts.selectExpr(
        "counter div 8 AS slot",
        "shiftleft(floor(2 * log2(count)), int(counter % 8 * 8)) AS eight",
    )
    zeros = lines.sparkSession.range(2**counter_bits // 8).selectExpr(
        "id AS slot", "0L AS eight"
    )
    slots = packed.union(zeros).groupBy("slot").agg(F.bit_or("eight").alias("eight"))
    sorted_sql = "sort_array(collect_list((slot, eight))).eight"
    unpack_sql = ", ".join(
        f"tinyint(shiftright(bits, {shift}) & 127)" for shift in range(0, 64, 8)
    )
    levels = slots.selectExpr(
        f"flatten(transform({sorted_sql}, bits -> array({unpack_sql}))) AS all"
    )
    return save(levels).scalar()


def _parity_bitmap_sql(keys_col: str, n_blocks: int) -> str:
    """Return SQL for the first 64 of ``64 * n_blocks`` parity bits. Each key flips one bit."""
    max_bit = 64 * n_blocks - 1
    masks = ", ".join(
        f"shiftleft(1L, {bit})" if bit < 64 else "0L" for bit in range(max_bit + 1)
    )
    return f"aggregate({keys_col}, 0L, (bits, key) -> bits ^ array({masks})[key & {max_bit}])"


def _prefix_length_sql(threshold: Fraction) -> str:
    """Return SQL for the length of the rarest-word prefix that any similar line must overlap."""
    complement = threshold.denominator - threshold.numerator
    denominator = threshold.denominator
    return f"int(size * {complement}L div {denominator}) + 1"


def _build_sketches(
    lines: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Compute the ``size``, parity bitmap and ``prefix`` of each line.

    Each word is keyed by its frequency level and 56 bits of its hash. The level lookup table is
    referenced once, in the very next projection, so Spark does not copy it into each row. The
    hashes are referenced twice, so they get their own projection, where generated code deduplicates
    them without boxing.
    """

    def build_sort_key(word_hash: Column) -> Column:
        level = F.col("levels")[_counter_index(word_hash, counter_bits)].cast("long")
        key = F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(word_hash, 8))
        # Make the keys non-nullable so Spark sorts them as primitives.
        return F.coalesce(key, F.lit(0))

    hashes = F.array_distinct(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    hashed = lines.select(
        *LINE_KEY, F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes")
    )
    levels = _frequency_levels(lines, counter_bits)
    with_levels = hashed.withColumns({"size": F.size("hashes"), "levels": levels})
    keys = F.sort_array(F.transform("hashes", build_sort_key))
    return with_levels.select(*LINE_KEY, "size", keys.alias("keys")).selectExpr(
        *LINE_KEY,
        "size",
        f"{_parity_bitmap_sql('keys', 1)} AS parity",
        f"if(size >= {LONG_LINE_THRESHOLD}, {_parity_bitmap_sql('keys', 2)}, NULL) AS half_parity",
        f"slice(keys, 1, {_prefix_length_sql(threshold)}) AS prefix",
    )


def _candidate_filter_sql(threshold: Fraction) -> str:
    """Return SQL for the bitmap, positional and length filters on same-token entries ``a``, ``b``.

    Each word found in only one of the two lines flips one parity bit, so the Hamming distance
    between their bitmaps is a lower bound on the number of differing words.
    """
    num = threshold.numerator
    denom = threshold.denominator
    xor = "a.parity ^ b.parity"
    half_xor = "a.half_parity ^ b.half_parity"
    hamming_128 = f"coalesce(bit_count({half_xor}) + bit_count({xor} ^ {half_xor}), 0)"
    max_overlap = "least(a.size - a.position, b.size - b.position)"
    return (
        f"bit_count({xor}) * {denom + num}L <= (a.size + b.size) * {denom - num}L"
        f" AND {hamming_128} * {denom + num}L <= (a.size + b.size) * {denom - num}L"
        f" AND {max_overlap} * {denom + num}L >= (a.size + b.size) * {num}L"
        f" AND least(a.size, b.size) * {denom}L >= greatest(a.size, b.size) * {num}L"
    )


def _find_candidate_entries(
    entries: DataFrame, n_salts: Column, threshold: Fraction
) -> DataFrame:
    """Return the prefix entries that may pass the filters with an entry from another line.

    The semi join stops at the first match, so its cost is linear in the size of a dense group.
    Both sides have the same plan, so they reuse one shuffle. All entries of a token that is too
    skewed for one task are treated as candidates.
    """
    unskewed = entries.filter(n_salts == 1)
    is_other_line = "(a.doc_id != b.doc_id OR a.line_no != b.line_no)"
    condition = F.expr(
        f"a.token = b.token AND {_candidate_filter_sql(threshold)} AND {is_other_line}"
    )
    matched = unskewed.alias("a").join(
        unskewed.alias("b").hint("merge"), condition, "left_semi"
    )
    return matched.union(entries.filter(n_salts > 1))


def _join_candidate_pairs(
    later: DataFrame, earlier: DataFrame, threshold: Fraction
) -> DataFrame:
    condition = F.expr(
        f"a.token = b.token AND {_candidate_filter_sql(threshold)} AND {IS_LATER_SQL}"
    )
    joined = later.alias("a").join(earlier.alias("b"), condition)
    return joined.select("a.doc_id", "a.line_no", "b.doc_id", "b.line_no")


def _find_likely_pairs(
    candidates: DataFrame, n_salts: Column, threshold: Fraction
) -> DataFrame:
    """Pair each entry with its likeliest matches: its token's earliest entry and a recent one."""
    entry = F.struct(*ENTRY_COLUMNS)
    earliest = save(
        candidates.groupBy("token").agg(F.min(entry).alias("b")).select("token", "b.*")
    )
    salt = F.pmod(F.hash(*LINE_KEY), n_salts * CANDIDATE_SLICES)
    window = Window.partitionBy("token", salt).orderBy(*LINE_KEY)
    adjacent_pairs = candidates.select(
        entry.alias("a"), F.lag(entry).over(window).alias("b")
    )
    filtered_pairs = adjacent_pairs.filter(_candidate_filter_sql(threshold))
    return _join_candidate_pairs(candidates, earliest, threshold).union(
        filtered_pairs.select("a.doc_id", "a.line_no", "b.doc_id", "b.line_no")
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line's key for each pair with Jaccard similarity at least ``threshold``."""
    other_key = ["other_doc_id", "other_line_no"]
    joined = pairs.toDF(*LINE_KEY, *other_key).distinct().join(lines, LINE_KEY)
    joined = joined.join(lines.toDF(*other_key, "other_line", "other_size"), other_key)
    num = threshold.numerator
    denom = threshold.denominator
    overlap = F.size(
        F.array_intersect(_split_words(F.col("line")), F.split("other_line", " "))
    )
    total_size = F.col("size").cast("long") + F.col("other_size")
    return joined.filter(
        overlap.cast("long") * (denom + num) >= total_size * num
    ).select(*LINE_KEY)


def _find_near_duplicates(
    lines: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of distinct lines that are near-duplicates of an earlier line.

    One match is enough to confirm a duplicate. Likely pairs are verified first, which resolves
    nearly all of a large cluster. Only unresolved lines are paired with all their candidates.
    """
    entries = sketches.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).drop("prefix")
    n_entries = sketches.selectExpr(f"sum({_prefix_length_sql(threshold)})").first()[0]
    salting = Salting.of(entries, ["token"], n_entries or 0)
    n_salts = F.lit(1) if salting.counts is None else salting.counts
    candidates = save(_find_candidate_entries(entries, n_salts, threshold))
    candidate_lines = filter_by_ids(
        lines, save(candidates.select(*LINE_KEY).distinct()), "left_semi"
    )
    sized_lines = save(
        candidate_lines.withColumn(
            "size", F.size(F.array_distinct(_split_words(F.col("line"))))
        )
    )
    likely_pairs = _find_likely_pairs(candidates, n_salts, threshold)
    confirmed = save(_verify_pairs(likely_pairs, sized_lines, threshold).distinct())
    remaining_pairs = _join_candidate_pairs(
        candidates.join(confirmed, LINE_KEY, "left_anti"), candidates, threshold
    )
    return confirmed.union(_verify_pairs(remaining_pairs, sized_lines, threshold))


@saved
def _find_lines_to_keep(
    docs: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return the non-duplicate line numbers per document, omitting documents that have none."""
    with settings(docs.sparkSession, HIGH_CARDINALITY_CONF):
        lines = save(_distinct_lines(docs))
        sketches = save(_build_sketches(lines, threshold, counter_bits))
    unique_lines = sketches.join(
        _find_near_duplicates(lines, sketches, threshold), LINE_KEY, "left_anti"
    )
    return unique_lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))


def _deduplicate(docs: DataFrame, similarity: float, counter_bits: int) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``removed_lines``."""
    if not 0.001 <= similarity <= 1 or not 3 <= counter_bits <= 26:
        raise InvalidInputError(
            "similarity must lie in [0.001, 1] and counter_bits in 3..26."
        )
    threshold = Fraction(similarity).limit_denominator()
    lines_to_keep = _find_lines_to_keep(
        docs.select("doc_id", "text"), threshold, counter_bits
    )
    indices = "sequence(0, size(lines) - 1)"
    has_word = r"lines[n] RLIKE r'[^\x20\x09-\x0D]'"
    removed_lines = (
        f"filter(array_except({indices}, nvl(kept, array())), n -> {has_word})"
    )
    deduped_text = rf"array_join(transform(array_except({indices}, removed_lines), n -> lines[n]), '\n')"
    return (
        docs.join(lines_to_keep.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumn("removed_lines", F.expr(removed_lines))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn(
            "text", F.expr(f"if(size(removed_lines) = 0, text, {deduped_text})")
        )
    )


def find_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and deduplicated ``text``.

    A line is removed if its word set has a Jaccard similarity of at least ``similarity`` with any
    earlier line, even one that is itself removed. Lines are ordered by ``doc_id`` and zero-based
    line number. Lines end at line feeds; words are split on ASCII whitespace and compared exactly.
    ``counter_bits`` sizes the word frequency table and does not affect the result.

    Blank lines are kept, null text is treated as empty, and long lines are never truncated. Rows
    with a null id are dropped, duplicate ids keep the lexicographically greatest text, and other
    columns are ignored. Empty input returns no rows.
    """
    return _deduplicate(
        select_texts(docs, "string"), similarity, counter_bits
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Remove the lines flagged by :func:`find_repeated_lines`, preserving all columns.

    Documents that become blank are dropped; those that were already blank are kept unchanged.
    """
    nested = nest_extra_columns(docs).withColumn(
        "had_words", F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    deduped = _deduplicate(nested, similarity, counter_bits)
    return unnest_extra_columns(
        deduped.filter("kept IS NOT NULL OR had_words IS NOT TRUE"), docs
    )
