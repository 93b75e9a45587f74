"""Line deduplication with an exact set-similarity join, using only built-in Spark functions.

Candidates are pruned with the PPJoin filters (Xiao, Wang, Lin and Yu, 2008) and the bitmap filter
of Sandes, Teodoro and Melo (2020). These operate on word hashes and have no false negatives unless
two words in one line have the same 64-bit hash. Every match is verified against the actual words.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from vialflow.llm.frames import (
    document_key,
    explode_salts,
    to_fraction,
    materialise,
    salt_for,
    join_results,
)
from vialflow.operators.joins import lookup
from vialflow.runtime import supplied_settings, temporary_stages

# A token packs a word's frequency level above this many hash bits, so rare words sort first.
_HASH_BITS = 40
_TOKEN_BITS = _HASH_BITS + 8
_LEVELS_PER_DOUBLING = 4
_MAX_COUNTER_BITS = 22
_LEAD_TOKENS = 2
_OTHER_WHITESPACE = "\t\v\f\r"
# A 64-bit parity bitmap is selective enough when a match can be missing at most this many words.
_MAX_SLACK_FOR_64_BIT_BITMAP = 12
_FILTER_COLUMNS = ("size", "bits", "upper_bits")
_SUMMARY_COLUMNS = ("place", *_FILTER_COLUMNS)
# The staged tables hold hashes, for which Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    counter_bits: int | None = None,
    slice_rows: int = 4096,
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus.

    Texts are split on line feeds, and lines on ASCII whitespace into case-sensitive word sets. A
    line is removed if its Jaccard similarity with an earlier line, in the same or an earlier
    document, is at least ``threshold``, even if that line is also removed. Blank lines are kept.

    Replaces ``text`` with the retained lines and adds ``n_lines`` and ``n_removed``. A null text
    stays null and has no lines; an empty text has one. See the package documentation for how
    duplicate rows, null ids and other columns are handled.

    The remaining parameters only affect performance. All words are counted in ``2 ** counter_bits``
    hash counters: by default one for every few documents, up to four million. Prefix tokens shared
    by more than ``slice_rows`` lines are salted to spread those lines across tasks.
    """
    exact_threshold = to_fraction(threshold)
    if counter_bits is None:
        counter_bits = min(
            max(documents.count().bit_length() - 2, 12), _MAX_COUNTER_BITS
        )
    spark = documents.sparkSession
    with temporary_stages(spark, keep_last=True), supplied_settings(
        spark, _NO_DICTIONARY_ENCODING
    ):
        kept = materialise(
            _find_retained_lines(documents, exact_threshold, counter_bits, slice_rows)
        )
    return join_results(documents, document_key(), kept, _rebuild_text)


def _find_retained_lines(
    documents: DataFrame, threshold: Fraction, counter_bits: int, slice_rows: int
) -> DataFrame:
    """Return the ``numbers`` of non-blank lines with no earlier match, per ``document``."""
    keyed_texts = documents.select(document_key(), "text")
    word_sets = _distinct_sets(_explode_lines(keyed_texts))
    distinct = materialise(
        _build_signatures(_with_tokens(word_sets, counter_bits), threshold)
    )
    candidates = materialise(
        _find_candidates(distinct, threshold, counter_bits, slice_rows)
    )
    candidates = materialise(_with_line_text(candidates, keyed_texts, counter_bits))

    # Most near-duplicates match an earlier line in this pass, which avoids enumerating their pairs.
    matched = materialise(_matches_on_lead_tokens(candidates, threshold))
    unmatched = candidates.join(matched, "place", "left_anti")
    removed = matched.union(_matches_on_all_tokens(unmatched, candidates, threshold))
    return _remaining_line_numbers(distinct, removed)


def _remaining_line_numbers(distinct: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the line ``numbers`` in ``distinct`` but not in ``removed``, per ``document``."""
    locations = distinct.select("place.*").unionByName(
        removed.select("place.*").withColumnRenamed("number", "gone"),
        allowMissingColumns=True,
    )
    # A document's lines span partitions, so partial aggregation would only build one-element lists.
    return (
        locations.repartition("id", "variant")
        .groupBy("id", "variant")
        .agg(
            array_except(collect_list("number"), collect_list("gone")).alias("numbers")
        )
        .select(struct("id", "variant").alias("document"), "numbers")
    )


def _explode_lines(keyed_texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line``, whitespace-normalised, with its location (``place``)."""
    numbered = posexplode(split(_normalise_whitespace("text"), "\n")).alias(
        "number", "line"
    )
    return (
        keyed_texts.select(_pushdown_barrier("document"), "text")
        .select("document", numbered)
        .filter(ltrim("line") != "")
        .select(
            struct("document.id", "document.variant", "number").alias("place"), "line"
        )
    )


def _pushdown_barrier(name: str) -> Column:
    """Pass a column unchanged through a generator to force its evaluation at this point.

    Otherwise Spark would inline its expression downstream and push filters on it down to the scan.
    """
    return explode(array(name)).alias(name)


def _document_key_from_place() -> Column:
    return struct("place.id", "place.variant").alias("document")


def _with_line_text(
    candidates: DataFrame, keyed_texts: DataFrame, counter_bits: int
) -> DataFrame:
    """Add each candidate's ``line`` text, splitting only documents that contain a candidate."""
    locations = materialise(
        candidates.groupBy(_document_key_from_place()).agg(
            collect_list("place").alias("places")
        )
    )
    lines = (
        keyed_texts.filter(
            _bitmap_might_contain(locations, col("document.variant"), counter_bits)
        )
        .join(locations, "document")
        .select("places", explode(array(split("text", "\n"))).alias("lines"))
        .select(explode("places").alias("place"), "lines")
        .select("place", col("lines")[col("place.number")].alias("line"))
    )
    return candidates.join(lines.dropDuplicates(["place"]), "place")


def _has_words(line: Column) -> Column:
    return line.rlike(r"\S")


def _normalise_whitespace(text_col: str) -> Column:
    """Replace whitespace other than line feeds with spaces. Most texts skip the regex."""
    needs_replacing = reduce(
        or_, (col(text_col).contains(char) for char in _OTHER_WHITESPACE)
    )
    replaced = regexp_replace(text_col, f"[{_OTHER_WHITESPACE}]", " ")
    return when(needs_replacing, replaced).otherwise(col(text_col))


def _words(line_col: str) -> Column:
    """Split a line into words. The result may include empty strings."""
    return split(_normalise_whitespace(line_col), " ")


def _to_dense_array(cells: DataFrame, length: int, shift: int = 0) -> Column:
    """Build a dense array as a scalar subquery shared by all tasks.

    Index ``id`` holds that cell's 32-bit ``value`` shifted left by ``shift``, or 0 if it is absent.
    """
    sorted_entries = sort_array(collect_list(shiftleft("id", 32) + zeroifnull("value")))
    return (
        cells.sparkSession.range(length)
        .join(cells, "id", "left")
        .select(
            transform(sorted_entries, lambda entry: shiftleft(entry % 2**32, shift))
        )
        .scalar()
    )


def _bitmap_might_contain(df: DataFrame, hash_col: Column, cell_bits: int) -> Column:
    """Test if a hash occurs in ``df`` with a bitmap of 16-bit cells. Allows false positives."""
    cell = shiftright(hash_col, 4).bitwiseAND(2**cell_bits - 1)
    bit_mask = _power_of_two(hash_col.bitwiseAND(15))
    bitmap_cells = df.groupBy(cell.alias("id")).agg(bit_or(bit_mask).alias("value"))
    return _to_dense_array(bitmap_cells, 2**cell_bits)[cell].bitwiseAND(bit_mask) != 0


def _distinct_sets(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, returning each one's first ``place`` and distinct word ``hashes``."""
    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    hashes = array_remove(hashes, xxhash64(lit("")))
    occurrence = struct("place", hashes.alias("hashes"))
    return (
        lines.select(unhex(sha1("line")).alias("digest"), occurrence.alias("placed"))
        .groupBy("digest")
        .agg(F.min("placed").alias("first"))
        .select("first.*")
    )


def _with_tokens(word_sets: DataFrame, counter_bits: int) -> DataFrame:
    """Convert each line's word hashes to ``tokens`` using an array of frequency counters.

    The count and the lookup reuse the same shuffle of the word sets, so texts are split only once.
    """
    counter_mask = 2**counter_bits - 1
    counter_levels = (
        word_sets.select(explode("hashes").alias("hashed"))
        .groupBy(col("hashed").bitwiseAND(counter_mask).alias("id"))
        .agg(floor(log2(count("*")) * _LEVELS_PER_DOUBLING).alias("value"))
    )
    levels = _to_dense_array(counter_levels, counter_mask + 1, shift=_HASH_BITS)

    def to_token(word_hash: Column) -> Column:
        # As long as the array is referenced only here, Spark does not copy it into every row.
        level = col("levels")[word_hash.bitwiseAND(counter_mask)]
        # Arrays with non-nullable elements are sorted as primitives rather than boxed objects.
        level = coalesce(level, lit(0))
        return level.bitwiseOR(shiftrightunsigned(word_hash, 64 - _HASH_BITS))

    tokens = transform("hashes", to_token).alias("tokens")
    return word_sets.withColumn("levels", levels).select("place", tokens)


def _build_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each line's location, unique id (``serial``), set size, bitmap and prefix.

    The bitmap holds the parities of 128 token buckets. ``bits`` is the XOR of its two 64-bit
    halves. ``upper_bits`` is the upper half, or null for lines short enough not to need it.
    """

    def parity_bitmap(start_bit: int) -> Column:
        one = lit(1).cast("long")
        masks = array(
            *(shiftleft(one * int(n >= start_bit), n % 64) for n in range(128))
        )
        return aggregate(
            "tokens",
            lit(0).cast("long"),
            lambda acc, token: acc.bitwiseXOR(masks[token.bitwiseAND(127)]),
        )

    size = F.size("tokens").cast("long")
    slack = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    return token_sets.select(
        monotonically_increasing_id().alias("serial"),
        "place",
        size.alias("size"),
        parity_bitmap(0).alias("bits"),
        when(slack > _MAX_SLACK_FOR_64_BIT_BITMAP, parity_bitmap(64)).alias(
            "upper_bits"
        ),
        F.slice(sort_array("tokens"), 1, slack.cast("int") + 1).alias("prefix"),
    )


def _find_candidates(
    distinct: DataFrame, threshold: Fraction, counter_bits: int, slice_rows: int
) -> DataFrame:
    """Return candidate lines with the prefix ``entries`` on which they may match another line.

    An entry holds a token, its ``position`` in the set and its number of salts (``slices``).
    Skewed tokens, which have more than one salt, bypass the filters.
    """
    prefix = posexplode("prefix").alias("position", "token")
    entries = distinct.select("serial", *_FILTER_COLUMNS, prefix)
    min_skewed_token = (
        math.floor(math.log2(slice_rows) * _LEVELS_PER_DOUBLING) << _HASH_BITS
    )
    skewed = materialise(
        entries.filter(col("token") >= min_skewed_token)
        .groupBy("token")
        .agg(ceil(count("*") / slice_rows).alias("slices"))
        .filter(col("slices") > 1)
    )
    min_match_size = col("size") - F.size("prefix") + 1
    bands = explode(sequence(_size_band(min_match_size), _size_band(col("size"))))
    banded = distinct.withColumn("band", bands).select(
        "serial", *_FILTER_COLUMNS, "band", prefix
    )
    non_skewed = banded.join(
        skewed.toDF("taken", "slices"), expr("token = taken"), "left_anti"
    )
    candidate_entries = (
        _filter_prefix_entries(non_skewed, threshold, counter_bits)
        .withColumn("slices", lit(1))
        .unionByName(lookup(entries, skewed, "token"))
        .groupBy("serial")
        .agg(
            sort_array(collect_set(struct("token", "position", "slices"))).alias(
                "entries"
            )
        )
    )
    return distinct.join(candidate_entries, "serial").select(
        *_SUMMARY_COLUMNS, "entries"
    )


def _size_band(size: Column) -> Column:
    """Return the band for which ``2 ** band <= size < 2 ** (band + 1)``."""
    return F.length(F.bin(size)) - 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent.cast("int"))


def _filter_prefix_entries(
    entries: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Keep entries that pass the filters against another line's entry for the same token.

    In a matching pair, the first common token occurs early enough in the shorter line to allow a
    match with a line of equal size. Only those entries are indexed: roughly the rarer half. They
    are indexed under their own size ``band``, and each entry is replicated to every band that could
    hold a match no longer than its line, so lines of very different sizes are never compared.
    """

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        condition = (
            _pair_equal("token") & _passes_filters(threshold) & ~_pair_equal("serial")
        )
        return left.alias("this").join(right.alias("other"), condition, "left_semi")

    # Pack token and band into one join key, which Spark sorts much faster than two columns.
    join_key = shiftleft(col("band").cast("long"), _TOKEN_BITS) + col("token")
    band_min = _power_of_two(shiftright("token", _TOKEN_BITS))
    size = col("size")
    remaining = col("size") - col("position")
    entries = entries.withColumn("token", join_key).drop("band")
    entries = entries.filter(
        _meets_jaccard_threshold(remaining, size + band_min, threshold)
    )
    is_indexed = _meets_jaccard_threshold(remaining, size * 2, threshold) & (
        size < band_min * 2
    )

    # Both join sides reuse one shuffle as long as no filter, even a null check, is pushed below it.
    non_null = {
        name: coalesce(name, lit(0)) for name in ("serial", "size", "bits", "token")
    }
    partitioned = entries.withColumns(non_null).repartition("token")
    partitioned = partitioned.withColumn("size", _pushdown_barrier("size"))
    probe_matches = materialise(semi_join(partitioned, partitioned.filter(is_indexed)))

    unindexed = materialise(probe_matches.filter(~is_indexed))
    reverse_probes = entries.filter(
        is_indexed & _bitmap_might_contain(unindexed, col("token"), counter_bits)
    )
    matches = probe_matches.union(semi_join(reverse_probes, unindexed))
    return matches.withColumn("token", col("token") % 2**_TOKEN_BITS)


def _matches_on_lead_tokens(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the locations of lines with an earlier match on the same leading token and salt.

    The semi join stops at the first match.
    """
    leads = candidates.select(
        *_SUMMARY_COLUMNS, "line", inline(F.slice("entries", 1, _LEAD_TOKENS))
    )
    leads = leads.withColumn("slice", salt_for("place", "slices"))
    is_match = when(_is_earlier_candidate(threshold), _is_similar(threshold))
    return (
        leads.alias("this")
        .join(
            leads.alias("other"),
            _pair_equal("token") & _pair_equal("slice") & is_match,
            "left_semi",
        )
        .select("place")
    )


def _matches_on_all_tokens(
    unmatched: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the locations of lines in ``unmatched`` that match any earlier candidate."""
    probes, index = (
        df.select(*_SUMMARY_COLUMNS, inline("entries"))
        for df in (unmatched, candidates)
    )
    probes = probes.withColumn("slice", explode_salts(col("slices"))).alias("this")
    index = index.withColumn("slice", salt_for("place", "slices")).alias("other")
    pairs = (
        probes.join(
            index,
            _pair_equal("token")
            & _pair_equal("slice")
            & _is_earlier_candidate(threshold),
        )
        .select(col("this.place").alias("later"), col("other.place").alias("earlier"))
        .distinct()
    )
    return (
        pairs.join(candidates.alias("this"), col("later") == col("this.place"))
        .join(candidates.alias("other"), col("earlier") == col("other.place"))
        .filter(_is_similar(threshold))
        .select("this.place")
        .distinct()
    )


def _column_pair(name: str) -> tuple[Column, Column]:
    return col(f"this.{name}"), col(f"other.{name}")


def _pair_equal(name: str) -> Column:
    this, other = _column_pair(name)
    return this == other


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _has_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    """Check whether two lines with ``overlap`` common words meet the Jaccard threshold."""
    size, other_size = _column_pair("size")
    return _meets_jaccard_threshold(overlap, size + other_size, threshold)


def _passes_filters(threshold: Fraction) -> Column:
    """Check the length, positional and bitmap filters for a pair of lines.

    Assumes that the lines are joined on their first common token.
    """
    (size, other_size), (position, other_position) = _column_pair("size"), _column_pair(
        "position"
    )
    folded_xor, upper_xor = (
        a.bitwiseXOR(b) for a, b in map(_column_pair, ("bits", "upper_bits"))
    )
    upper_xor = zeroifnull(upper_xor)
    hamming_distance = bit_count(folded_xor.bitwiseXOR(upper_xor)) + bit_count(
        upper_xor
    )
    length_bound = least(size, other_size)
    position_bound = least(size - position, other_size - other_position)
    bitmap_bound = shiftright(size + other_size - hamming_distance, 1)
    # Checking the folded bitmap against the maximum allowed word difference prunes most pairs.
    prefilter = bit_count(folded_xor) * threshold.numerator <= size * (
        threshold.denominator - threshold.numerator
    )
    return prefilter & _has_min_overlap(
        least(length_bound, position_bound, bitmap_bound), threshold
    )


def _is_earlier_candidate(threshold: Fraction) -> Column:
    return _passes_filters(threshold) & (col("other.place") < col("this.place"))


def _is_similar(threshold: Fraction) -> Column:
    common_words = array_intersect(
        array_remove(_words("this.line"), ""), _words("other.line")
    )
    return _has_min_overlap(F.size(common_words).cast("long"), threshold)


def _rebuild_text(kept: Column) -> Column:
    def rebuild(lines: Column) -> Column:
        blank = array_compact(
            transform(lines, lambda line, n: when(~_has_words(line), n))
        )
        line_numbers = sort_array(concat(blank, coalesce(kept["numbers"], array())))
        return _let(
            line_numbers,
            lambda indices: struct(
                array_join(transform(indices, lambda n: lines[n]), "\n").alias("text"),
                zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
                zeroifnull(array_size(lines) - F.size(indices))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    return _let(split("text", "\n"), rebuild)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once, however often the expression built by ``body`` references it."""
    return transform(array(value), body)[0]
