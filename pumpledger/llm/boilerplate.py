"""Remove boilerplate lines shared by many sites, such as cookie notices and footers.

Uses only built-in DataFrame functions. Detection shuffles only line hashes; the documents are then joined once
with the line positions to remove.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pumpledger.llm.skew import broadcast_if_small, salt, with_group_aggregates
from pumpledger.llm.texts import row_key
from pumpledger.session import materialize

_LINE_PADDING = " \t\r\f\v"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    mirrors_count_once: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on ``min_sites`` or more distinct sites.

    Returns all rows and columns, and adds or replaces ``n_lines`` and ``n_removed``. Lines are split on ``\\n``
    and compared after trimming ASCII whitespace. Blank lines are always kept, and a line repeated within a site
    counts once for that site. With ``mirrors_count_once``, identical texts are attributed to the site of the
    first copy, so that a widely mirrored article isn't mistaken for boilerplate.

    A null text stays null and has zero lines; a text that is all boilerplate becomes empty. Rows with a null site
    don't add to site counts but are still cleaned. Duplicate rows are preserved, and null ids have no effect.
    """
    removals = _find_boilerplate_positions(
        docs, site, min_sites, sketch_bits, mirrors_count_once
    )
    columns = {
        "text": _remove_lines_at(removals["at"]),
        "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removals["at"]), lit(0)).cast("long"),
    }
    doc_columns = [
        columns.pop(name, docs[f"`{name}`"]).alias(name) for name in docs.columns
    ]
    joined = docs.join(removals, row_key() == removals["row"], "left")
    return joined.select(
        *doc_columns, *(value.alias(name) for name, value in columns.items())
    )


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    mirrors_count_once: bool = False,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but add no columns and drop documents that become blank."""
    removals = _find_boilerplate_positions(
        docs, site, min_sites, sketch_bits, mirrors_count_once
    )
    cleaned = docs.join(removals, row_key() == removals["row"], "left").withColumn(
        "text", _remove_lines_at(removals["at"])
    )
    return cleaned.where(~removals["leaves_blank"].eqNullSafe(True)).drop(
        *(removals[name] for name in removals.columns)
    )


def _find_boilerplate_positions(
    docs: DataFrame,
    site: Column | str,
    min_sites: int,
    sketch_bits: int,
    mirrors_count_once: bool,
) -> DataFrame:
    """Return the boilerplate line positions (``at``) and a ``leaves_blank`` flag for each affected ``row``."""
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be shared.")
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(_LINE_PADDING)))
    line_hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    site = (col(site) if isinstance(site, str) else site).cast("string")
    site_hash = when(site.isNotNull(), xxhash64(site))
    hashed_docs = materialize(
        docs.select(
            row_key().alias("row"), site_hash.alias("site"), line_hashes.alias("lines")
        )
    )

    site_docs = (
        _assign_canonical_site(hashed_docs) if mirrors_count_once else hashed_docs
    )
    site_docs = site_docs.withColumns(
        {"salt": salt("row"), "filled": array_size(array_compact("lines"))}
    )
    occurrences = site_docs.select("*", posexplode("lines").alias("at", "line")).where(
        col("line").isNotNull()
    )
    frequent_lines = _find_frequent_lines(occurrences, min_sites, sketch_bits).select(
        "line", explode("salts").alias("salt")
    )
    removals = (
        occurrences.join(frequent_lines, ["line", "salt"])
        .groupBy("row", "filled")
        .agg(collect_set("at").alias("at"))
    )
    materialized = materialize(
        removals.select(
            "row", "at", (array_size("at") == col("filled")).alias("leaves_blank")
        )
    )
    return broadcast_if_small(materialized, 128 + 4 * array_size("at"))


def _split_lines() -> Column:
    return split("text", "\n")


def _assign_canonical_site(hashed_docs: DataFrame) -> DataFrame:
    """Assign all rows with the same text their first non-null site, ordered by ``doc_id``."""
    texts = hashed_docs.withColumn("text_hash", col("row.text_hash"))
    origin = when(col("site").isNotNull(), struct("row.doc_id", "site"))
    with_origin = with_group_aggregates(
        texts, ["text_hash"], "row", origin=(F.min, origin)
    )
    return materialize(with_origin.select("row", "origin.site", "lines"))


def _find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the lines found on at least ``min_sites`` sites, with the ``salts`` they occur under.

    Distinct sites are estimated with HyperLogLog sketches, built per salt and merged per line. Only lines near
    the threshold get an exact distinct count, which is cheap because they have few sites.
    """
    margin = ceil(min_sites * _SKETCH_MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits))
    sketches = occurrences.groupBy("line", "salt").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )
    estimates = sketches.groupBy("line").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("sites"),
        collect_list("salt").alias("salts"),
    )
    candidates = materialize(estimates.where(col("sites") >= min_sites - margin))
    above_margin = col("sites") >= min_sites + margin

    borderline = candidates.where(~above_margin).select(
        "line", explode("salts").alias("salt")
    )
    exact_counts = (
        occurrences.join(borderline, ["line", "salt"])
        .groupBy("line")
        .agg(count_distinct("site").alias("exact"))
    )
    return candidates.join(exact_counts, "line", "left").where(
        above_margin | (col("exact") >= min_sites)
    )


def _remove_lines_at(positions: Column) -> Column:
    """Remove the lines at ``positions``, if any, from ``text``. Runs in time linear in the number of lines."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), positions
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return when(positions.isNull(), col("text")).otherwise(
        transform(array(_split_lines()), join_remaining_lines)[0]
    )
