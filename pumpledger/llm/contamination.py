"""Detect benchmark contamination in documents, even when numbers, names and units have been substituted.

Uses only built-in DataFrame functions. A text's *template* is its word sequence with a typed placeholder for each
number, unit and name. N-gram windows of the document templates are prefiltered with a Bloom filter and hash-joined
with the benchmark: first with its keys only, then with the full items for documents that match enough keys. Hits that
place an item at the same document offset form an *alignment*, whose placeholders are its *slots*. If the slots were
substituted consistently, the whole alignment is kept; otherwise only its verbatim windows are. A document matches if
the retained windows cover enough of the item.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from pumpledger.llm.skew import broadcast_if_small
from pumpledger.llm.texts import row_key, whole_text
from pumpledger.session import materialize, materialize_with_metrics

# Matches words, numbers (including internal separators) and unit symbols.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,:/]\p{N}++)*+|[\p{Sc}%°]"

# English number words, and common units of length, mass, volume, time and money.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
mm cm m km ft yd mi mph kph inch inches foot feet yard yards mile miles meter meters metre metres
centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres
mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
ml l liter liters litre litres cup cups pint pints gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
cent cents penny pence dollar dollars euro euros percent degree degrees
""".split()

# Placeholder values that replace word hashes in a template.
_NUMBER, _UNIT, _NAME = _PLACEHOLDERS = 1, 2, 3
# Minimum non-placeholder words per window. With fewer, it would match arbitrary lists of names or numbers.
_LEAST_WORDS = 4
# Maximum number of Bloom filter rows (two longs each), regardless of benchmark size.
_FILTER_ROWS = 2**22


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    max_conflicts: int = 0,
    broadcast_bytes: int = 2**28,
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    Matching ignores case and punctuation, and treats any capitalised word as a possible name. Matching windows of
    ``window`` words must cover ``min_words`` words of the item (all of it, if shorter) and as many of the document;
    segments separated by insertions or deletions are counted together. Slots conflict when one item value maps to two
    document values, or two item names map to one. If a segment has more than ``max_conflicts`` conflicts, only its
    verbatim windows count, so an exact quote is found regardless of context. The benchmark's keys and windows are each
    broadcast if they fit in ``broadcast_bytes``, and shuffled otherwise.

    Columns: ``doc_id``, ``text_hash`` (distinguishes rows with the same id), ``item_id``, ``first_word`` (zero-based
    position in the document), ``matched_words``, ``coverage`` (of the item, across all segments) and ``changed_slots``.
    Null or empty texts and items shorter than four words never match. Duplicate rows match once.
    """
    if window < _LEAST_WORDS:
        raise ValueError(f"A window needs at least {_LEAST_WORDS} words.")
    widths = collect_set(array_size("item_words"))
    item_windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window), widths=widths
    )
    required_words = least(lit(min_words), "item.length")
    keys = materialize(
        item_windows.groupBy("key").agg(F.min(required_words).alias("needed"))
    )

    texts = _with_templates(docs.select(row_key().alias("row"), "text"))
    doc_windows = _build_ngram_windows(
        texts.withColumn("width", explode(lit(metrics["widths"] or [window]))), window
    )
    prefiltered = _prefilter_windows(doc_windows, keys).select(
        "row", "start", "key", _slice_window("words").alias("words")
    )
    candidates = _filter_candidate_windows(
        prefiltered.join(broadcast_if_small(keys, 48, broadcast_bytes), "key")
    )
    hits = candidates.join(
        broadcast_if_small(item_windows, 96 + 16 * window, broadcast_bytes), "key"
    )

    alignments = _resolve_alignment_conflicts(_alignments(hits), max_conflicts)
    coverage = alignments.groupBy("row", "item").agg(
        collect_list(struct("first_word", "matched_words", "changed_slots")).alias(
            "parts"
        ),
        _count_covered_words(collect_set("item_positions")).alias("of_item"),
        _count_covered_words(collect_list("positions")).alias("of_document"),
    )
    matched = coverage.where(
        least("of_item", "of_document") >= required_words
    ).withColumn("part", explode("parts"))
    return matched.select(
        "row.*",
        "item.item_id",
        "part.first_word",
        "part.matched_words",
        (col("of_item") / col("item.length")).alias("coverage"),
        "part.changed_slots",
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize :func:`benchmark_matches` with one row per row of ``docs``.

    Columns: ``doc_id``, ``contaminated``, ``item_ids`` (sorted), the maximum ``coverage``, and
    ``reparameterised``, which is true if any item appears with different slot values.
    """
    summary = matches.groupBy(struct("doc_id", "text_hash").alias("row")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or(col("changed_slots") > 0).alias("reparameterised"),
    )
    joined = docs.select(row_key().alias("row")).join(summary, "row", "left")
    return joined.select(
        "row.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`benchmark_matches`, unchanged."""
    contaminated_keys = materialize(
        matches.select(struct("doc_id", "text_hash").alias("row")).distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        row_key() == contaminated_keys["row"],
        "anti",
    )


def _with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (the hashes of its case-folded words) and ``template``."""

    def hash_token(token: Column) -> Column:
        return xxhash64(upper(token))

    def is_in_word_list(word_hash: Column, word_list: list[str]) -> Column:
        return word_hash.isin(
            [expr(f"xxhash64(upper('{word}'))") for word in word_list]
        )

    def to_template_value(token: Column, word_hash: Column) -> Column:
        return (
            when(is_in_word_list(word_hash, NUMBER_WORDS), _NUMBER)
            .when(is_in_word_list(word_hash, UNIT_WORDS), _UNIT)
            # Fast path that lets most words skip the regexes below.
            .when(F.ascii(token).between(ord("a"), ord("z")), word_hash)
            .when(token.rlike(r"^[\p{Lu}\p{Lt}]"), _NAME)
            .when(token.rlike(r"^\p{L}"), word_hash)
            .when(token.rlike(r"^\p{N}"), _NUMBER)
            .otherwise(_UNIT)
        )

    return (
        df.withColumn("tokens", regexp_extract_all(whole_text("text"), lit(_TOKEN), 0))
        .withColumn("words", transform("tokens", hash_token))
        .withColumn("template", zip_with("tokens", "words", to_template_value))
        .drop("text", "tokens")
    )


def _build_ngram_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Emit two rows per window of ``width`` words at ``start``: one ``key`` for its words and one for its template.

    The word key catches copies with altered case, since case determines which words are treated as names.
    """

    def hash_window(col_name: str) -> Column:
        offsets = range(max_width)
        return xxhash64(
            *(when(col("width") > i, get(col_name, col("start") + i)) for i in offsets)
        )

    last_start = array_size("words") - col("width")
    windows = texts.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return windows.select(
        "*",
        posexplode(array(hash_window("words"), hash_window("template"))).alias(
            "templated", "key"
        ),
    )


def _slice_window(col_name: str) -> Column:
    return F.slice(col_name, col("start") + 1, col("width"))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = _with_templates(
        benchmark.select(
            "item_id", xxhash64("text").alias("text_hash"), "text"
        ).distinct()
    )
    length = array_size("words")
    width = greatest(lit(_LEAST_WORDS), least(lit(window), length))
    windows = _build_ngram_windows(items.withColumn("width", width), window)
    n_literal_words = array_size(
        F.filter(_slice_window("template"), lambda word: ~word.isin(*_PLACEHOLDERS))
    )
    selective_windows = windows.where(
        (col("templated") == 0) | (n_literal_words >= _LEAST_WORDS)
    )
    return selective_windows.select(
        "key",
        struct("item_id", "text_hash", length.alias("length")).alias("item"),
        col("start").alias("item_start"),
        _slice_window("words").alias("item_words"),
        _slice_window("template").alias("item_template"),
    ).distinct()


def _prefilter_windows(windows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter windows with a Bloom filter of ``keys``. The false positive rate is about 1% at 20 million keys.

    This avoids shuffling all corpus windows, even when the benchmark is too large to broadcast.
    """
    filter_index = shiftright("key", 18).bitwiseAND(_FILTER_ROWS - 1)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(filter_index.alias("line")).agg(
        bit_or(mask).alias("bits")
    )
    return windows.join(
        broadcast(bloom_filter),
        (filter_index == col("line")) & (mask.bitwiseAND(col("bits")) == mask),
        "semi",
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the distinct word positions across all ``spans``."""
    return array_size(array_distinct(flatten(spans)))


def _filter_candidate_windows(known: DataFrame) -> DataFrame:
    """Keep a document's ``known`` windows only if they cover enough words for at least one of their items.

    This prevents join fan-out on common phrases shared by many items and many documents.
    """

    def get_positions(window: Column) -> Column:
        return sequence(
            window["start"], window["start"] + array_size(window["words"]) - 1
        )

    by_doc = known.groupBy("row").agg(
        F.min("needed").alias("needed"),
        collect_set(struct("start", "key", "words")).alias("windows"),
    )
    return by_doc.where(
        _count_covered_words(transform("windows", get_positions)) >= col("needed")
    ).select("row", inline("windows"))


def _alignments(hits: DataFrame) -> DataFrame:
    """Group hits by document, item and offset. Each group's size is bounded by the item's word count."""
    return hits.groupBy(
        "row", "item", (col("start") - col("item_start")).alias("offset")
    ).agg(
        array_sort(
            collect_set(struct("item_start", "words", "item_words", "item_template"))
        ).alias("hits")
    )


def _resolve_alignment_conflicts(
    alignments: DataFrame, max_conflicts: int
) -> DataFrame:
    """Reduce alignments that exceed ``max_conflicts`` to their verbatim hits, then recompute the statistics."""
    verbatim_hits = F.filter("hits", lambda hit: hit["words"] == hit["item_words"])
    valid_hits = when(col("conflicts") <= max_conflicts, col("hits")).otherwise(
        verbatim_hits
    )
    # Drop empty alignments with explode: a row filter would make Spark recompute the conflicts for each reference.
    non_empty_hits = explode(
        F.filter(array(valid_hits), lambda hits: array_size(hits) > 0)
    )
    return _with_alignment_stats(
        _with_alignment_stats(alignments).select(
            "row", "item", "offset", non_empty_hits.alias("hits")
        )
    )


def _with_alignment_stats(alignments: DataFrame) -> DataFrame:
    """Add each alignment's covered word positions and its counts of matched words, changed slots and conflicts."""

    def align_words(hit: Column) -> Column:
        return transform(
            hit["words"],
            lambda doc_word, i: struct(
                (hit["item_start"] + i).alias("at"),
                hit["item_template"][i].alias("kind"),
                hit["item_words"][i].alias("asked"),
                doc_word.alias("found"),
            ),
        )

    def count_conflicts(slots_col: str, field: str) -> Column:
        """Return the number of distinct (item, document) value pairs minus the number of distinct ``field`` values."""
        pairs = array_distinct(
            transform(slots_col, lambda slot: xxhash64(slot["asked"], slot["found"]))
        )
        return array_size(pairs) - array_size(array_distinct(col(slots_col)[field]))

    # Deduplicate overlapping windows: each hit contributes only the words that the next one doesn't cover.
    non_overlapping_words = transform(
        "hits",
        lambda hit, i: F.filter(
            align_words(hit),
            lambda word: coalesce(
                word["at"] < get("hits", i + 1)["item_start"], lit(True)
            ),
        ),
    )
    return (
        alignments.withColumn("covered", flatten(non_overlapping_words))
        .withColumn(
            "slots", F.filter("covered", lambda word: word["kind"].isin(*_PLACEHOLDERS))
        )
        .withColumn("names", F.filter("slots", lambda slot: slot["kind"] == _NAME))
        .select(
            *alignments.columns,
            (col("hits")[0]["item_start"] + col("offset")).alias("first_word"),
            col("covered.at").alias("item_positions"),
            transform("covered.at", lambda position: position + col("offset")).alias(
                "positions"
            ),
            array_size("covered").alias("matched_words"),
            array_size(
                F.filter("slots", lambda slot: slot["asked"] != slot["found"])
            ).alias("changed_slots"),
            (
                count_conflicts("slots", "asked") + count_conflicts("names", "found")
            ).alias("conflicts"),
        )
    )
