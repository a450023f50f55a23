"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same vocabulary, order and smoothing are built from exact counts: one on the target
documents, one on the whole corpus. Both models and the vocabulary stay distributed. The corpus is stored as blocks
of tokens, which query hash buckets in two rounds. First each block sends its distinct tokens with their counts, and
the buckets assign ids to those that occur more than once in the corpus. Then it sends its distinct n-grams with their
counts, each bucket sums them and returns the totals, and the block scores its documents. To avoid skew, a block
requests each token or n-gram once regardless of its frequency, and the number of buckets grows with the corpus.
Requests to a bucket are merged by tree aggregation, so no task receives requests from all blocks.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pumpledger.llm import varints
from pumpledger.llm.ragged import Ragged, splitmix64
from pumpledger.llm.texts import hash_strings, chunk_text_batches, whole_text
from pumpledger.session import materialize, materialize_with_metrics

# Ids start at 1, so that n-grams of different orders never have the same key.
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_KEY_BITS = 63
_MAX_ORDER = 3

_SPACE, _WORD, _SIGN = 0, 1, 2
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[: ord(" ") + 1] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _SIGN

_MODELS = ("target", "background")
_BLOCKS = "doc_ids array<long>, lengths array<long>, tokens long, words long, hashes binary, uses binary, packed binary"
_WORD_REQUESTS = "asker long, bucket long, keys binary, uses binary"
_WORD_ANSWERS = "asker long, bucket long, ranks binary, known long"
_REQUESTS = "asker long, bucket long, keys binary, target binary, background binary"
_ANSWERS = "asker long, bucket long, target binary, background binary"
_SCORES = "doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    *,
    prior: float = 100.0,
    block_bytes: int = 2**22,
    fan_in: int = 2**16,
) -> DataFrame:
    """Score each row of ``docs`` by its similarity to the documents in ``target_ids``, relative to the corpus.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, the mean loss in bits per token under each model
    (``target_entropy``, ``background_entropy``) and their difference, ``score``. Lower scores are closer to the
    target. Tokens are words, runs of punctuation and an end-of-document token. The vocabulary contains every token that
    occurs at least twice in the corpus; the rest map to a single unknown token. Each order is smoothed with ``prior``
    pseudo-counts from the order below. Background counts are scaled to the target's size, and a document's own counts
    are excluded when it is scored (leave-one-out), so neither model benefits from its size or from having been trained
    on the document. A task holds about ``block_bytes`` of text, or the requests of about ``fan_in`` blocks; neither
    setting affects the result.

    A null or empty text has only the end token. Duplicate rows are counted each time, duplicate target ids once, and a
    null id is never in the target. Without target documents every score is 0. Other columns are ignored.
    """
    if not 1 <= order <= _MAX_ORDER or prior <= 0:
        raise ValueError("The order must be 1 to 3, and the prior positive.")
    if fan_in < 2:
        raise ValueError("A task must pool the requests of at least two blocks.")
    texts = docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
    blocks, corpus_stats = materialize_with_metrics(
        _build_token_blocks(texts, block_bytes),
        tokens=F.sum("tokens"),
        words=F.sum("words"),
        blocks=F.count("*"),
    )
    # Use enough buckets that each receives fewer keys than the number of n-grams one block sends.
    min_buckets = max(docs.sparkSession.sparkContext.defaultParallelism, 2)
    word_buckets, buckets = (
        max(8 * (corpus_stats[metric] or 0) // block_bytes, min_buckets)
        for metric in ("words", "tokens")
    )
    ranks, vocabulary = _vocabulary(
        blocks, word_buckets, corpus_stats["blocks"], fan_in
    )

    doc_lengths = blocks.select(
        "block", inline(arrays_zip(col("doc_ids").alias("doc_id"), "lengths"))
    )
    by_block = doc_lengths.join(target_ids.select("doc_id"), "doc_id", "semi").groupBy(
        "block"
    )
    targets, target_stats = materialize_with_metrics(
        by_block.agg(
            collect_set("doc_id").alias("targets"), F.sum("lengths").alias("tokens")
        ),
        tokens=F.sum("tokens"),
    )
    ranked_blocks = blocks.drop("tokens", "words", "hashes").join(
        ranks.hint("merge"), "block", "left"
    )
    labeled_blocks = ranked_blocks.join(targets.drop("tokens"), "block", "left")

    models = _ModelMetadata(
        order,
        vocabulary,
        prior,
        buckets,
        target_stats["tokens"] or 0,
        corpus_stats["tokens"] or 0,
    )
    responses = _query_buckets(
        labeled_blocks.mapInArrow(models.request, _REQUESTS),
        corpus_stats["blocks"],
        fan_in,
        _Pool.totals,
        _ANSWERS,
    )
    cogrouped = labeled_blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    scored = cogrouped.applyInArrow(
        lambda block, totals: models.score(block, totals), _SCORES
    )
    return scored.withColumn("score", col("target_entropy") - col("background_entropy"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the distinct token hashes, and each text as indices into them."""
    text_bytes = Ragged.from_strings(texts)
    kinds = _BYTE_KINDS[text_bytes.values]
    runs, lengths = Ragged(kinds, text_bytes.offsets).runs()
    is_token = runs.values != _SPACE
    hashes, indices = hash_strings(
        Ragged.from_lengths(
            text_bytes.values[kinds != _SPACE], lengths[is_token]
        ).to_binary()
    )
    return hashes, Ragged(indices, runs.where(is_token).offsets)


def _build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` of documents, with its sorted distinct token ``hashes`` and counts (``uses``).

    A block's tokens are dictionary-encoded, most frequent first, and compressed into a single binary value.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, block_bytes):
            hashes, tokens = _tokenize(batch["text"])
            hash_order = np.argsort(hashes)
            counts = np.bincount(tokens.values, minlength=len(hashes))[hash_order]
            # Code 0 is reserved for the end token.
            codes = np.empty(len(hashes), "<u4")
            codes[hash_order[_argsort_by_frequency(counts)]] = np.arange(
                1, len(hashes) + 1
            )
            encoded = np.insert(codes[tokens.values], tokens.offsets[1:], 0)
            # Frequent tokens have small codes, so splitting into byte planes makes the high bytes compress well.
            packed = pa.compress(
                encoded.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [tokens.lengths + 1],
                    "tokens": [len(encoded)],
                    "words": [len(hashes)],
                    "hashes": [hashes[hash_order].astype("<u8").tobytes()],
                    "uses": varints.pack(_to_single_row(counts)),
                    "packed": [packed],
                }
            )

    blocks = texts.mapInArrow(encode_blocks, _BLOCKS)
    return blocks.withColumn(
        "block", xxhash64("doc_ids", "packed", monotonically_increasing_id())
    )


def _argsort_by_frequency(uses: np.ndarray) -> np.ndarray:
    return np.argsort(-uses, kind="stable")


def _to_single_row(values: np.ndarray) -> Ragged:
    return Ragged.from_lengths(values, [len(values)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _bucket_hashes(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, Ragged]:
    """Range-partition sorted hashes. Return the non-empty bucket ids and each hash's offset within its bucket."""
    bucket_ids, keys = np.divmod(hashes, np.uint64(-(-(2**64) // buckets)))
    distinct_ids, sizes = np.unique(bucket_ids, return_counts=True)
    return distinct_ids.astype(np.int64), Ragged.from_lengths(
        keys.astype(np.int64), sizes
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A vocabulary of ``size`` ids, all below ``id_limit``. A word's id is derived from its bucket and rank in it."""

    size: int
    id_limit: int
    buckets: int

    def ids(self, row: dict) -> np.ndarray:
        """Return the vocabulary id for each of a block's dictionary codes. The row must include ``ranks``."""
        responses = row["ranks"] or []
        ranks = varints.unpack(
            pa.array([response["ranks"] for response in responses], pa.binary())
        )
        bucket_ids = np.array([response["bucket"] for response in responses], np.int64)[
            ranks.owners
        ]
        ids = np.where(
            ranks.values > 0,
            (ranks.values - 1) * self.buckets + bucket_ids + _FIRST_WORD,
            _UNKNOWN,
        )
        return np.append(
            _END,
            ids[_argsort_by_frequency(varints.unpack(pa.array([row["uses"]])).values)],
        )

    def extend(
        self, contexts: np.ndarray, ids: np.ndarray | int, order: int
    ) -> np.ndarray:
        """Build keys for n-grams of ``order`` by packing ids in base ``id_limit``, or hashing if that would overflow."""
        if self.id_limit**order <= 2**_KEY_BITS:
            return contexts * self.id_limit + ids
        hashed = splitmix64(
            splitmix64(contexts.view(np.uint64)) + np.asarray(ids).astype(np.uint64)
        )
        return (hashed >> 64 - _KEY_BITS).view(np.int64)


def _vocabulary(
    blocks: DataFrame, buckets: int, askers: int, fan_in: int
) -> tuple[DataFrame, _Vocabulary]:
    """Assign ids to tokens that occur at least twice. Return each block's per-bucket ``ranks`` and the vocabulary."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            bucket_ids, keys = _bucket_hashes(
                np.frombuffer(row["hashes"], "<u8"), buckets
            )
            counts = varints.unpack(pa.array([row["uses"]])).values
            yield pa.record_batch(
                {
                    "asker": np.full(len(bucket_ids), row["block"]),
                    "bucket": bucket_ids,
                    "keys": varints.pack_ascending(keys),
                    "uses": varints.pack(Ragged(counts, keys.offsets)),
                }
            )

    requests = (
        blocks.where("words > 0")
        .select("block", "hashes", "uses")
        .mapInArrow(build_requests, _WORD_REQUESTS)
    )
    responses = materialize(
        _query_buckets(requests, askers, fan_in, _Pool.ranks, _WORD_ANSWERS)
    )
    by_bucket = responses.groupBy("bucket").agg(F.max("known").alias("known"))
    n_words, max_rank = by_bucket.agg(F.sum("known"), F.max("known")).first()
    by_block = responses.groupBy(col("asker").alias("block"))
    ranks = by_block.agg(
        sort_array(collect_list(struct("bucket", "ranks"))).alias("ranks")
    )
    return ranks, _Vocabulary(
        (n_words or 0) + 2, (max_rank or 0) * buckets + _FIRST_WORD, buckets
    )


class _Block:
    """A decoded block's distinct n-gram ``keys`` and, per order, the index of the key ending at each token."""

    def __init__(self, row: dict, vocabulary: _Vocabulary, order: int, buckets: int):
        self.doc_ids = row["doc_ids"]
        byte_planes = pa.decompress(row["packed"], 4 * sum(row["lengths"]), "zstd")
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .reshape(-1)
        )
        self.tokens = Ragged.from_lengths(vocabulary.ids(row)[codes], row["lengths"])
        targets = set(row["targets"] or ())
        self.in_target = np.array([doc_id in targets for doc_id in self.doc_ids])

        ngrams = [self.tokens.values]
        start_context = np.array([_END], np.int64)
        for length in range(2, order + 1):
            contexts = np.roll(ngrams[-1], 1)
            contexts[self.tokens.firsts] = start_context
            ngrams.append(vocabulary.extend(contexts, self.tokens.values, length))
            start_context = vocabulary.extend(start_context, _END, length)
        encoded = pa.array(np.concatenate(ngrams)).dictionary_encode()
        self.keys = encoded.dictionary.to_numpy()
        self.ngrams = encoded.indices.to_numpy().reshape(order, -1)
        self.buckets = (splitmix64(self.keys.view(np.uint64)) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        key_order = np.argsort(self.keys)
        self.request_order = key_order[
            np.argsort(self.buckets[key_order], kind="stable")
        ]

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in ``ngrams``."""
        return np.bincount(ngrams.reshape(-1), minlength=len(self.keys))

    def own_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        pair_ids = (
            pa.array(self.tokens.owners << 32 | ngrams)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.bincount(pair_ids)[pair_ids]


@dataclass(frozen=True)
class _ModelMetadata:
    """The parameters of both models that tasks need, excluding the n-gram counts."""

    order: int
    vocabulary: _Vocabulary
    prior: float
    buckets: int
    target_tokens: int
    corpus_tokens: int

    def request(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct n-grams and their local counts, one row per bucket."""
        for row in _rows(batches):
            block = _Block(row, self.vocabulary, self.order, self.buckets)
            bucket_ids, sizes = np.unique(block.buckets, return_counts=True)
            target_ngrams = block.ngrams.compress(
                block.in_target[block.tokens.owners], axis=1
            )
            keys, target_counts, background_counts = (
                Ragged.from_lengths(values[block.request_order], sizes)
                for values in (
                    block.keys,
                    block.count(target_ngrams),
                    block.count(block.ngrams),
                )
            )
            yield pa.record_batch(
                {
                    "asker": np.full(len(bucket_ids), row["block"]),
                    "bucket": bucket_ids.astype(np.int64),
                    "keys": varints.pack_ascending(keys),
                    "target": varints.pack(target_counts),
                    "background": varints.pack(background_counts),
                }
            )

    def score(self, block_table: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the cross-entropies of a block's documents from the totals returned by the buckets."""
        block = _Block(
            block_table.to_pylist()[0], self.vocabulary, self.order, self.buckets
        )
        responses = responses.sort_by("bucket")
        columns = {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "in_target": block.in_target,
        }
        columns["n_tokens"] = lengths = block.tokens.lengths
        own_counts = [block.own_counts(ngrams) for ngrams in block.ngrams]
        for name, size, in_training in (
            ("target", self.target_tokens, np.repeat(block.in_target, lengths)),
            ("background", self.corpus_tokens, True),
        ):
            totals = np.empty(len(block.keys))
            totals[block.request_order] = varints.unpack(
                responses[name].combine_chunks()
            ).values
            scale = self.target_tokens / max(size, 1)
            counts = [
                (totals[ngrams] - held_out * in_training) * scale
                for ngrams, held_out in zip(block.ngrams, own_counts)
            ]
            losses = self._losses(
                block.tokens,
                counts,
                (size - np.repeat(lengths, lengths) * in_training) * scale,
            )
            columns[f"{name}_entropy"] = (
                np.add.reduceat(losses, block.tokens.firsts) / lengths
            )
        return pa.table(columns)

    def _losses(
        self, tokens: Ragged, counts: list[np.ndarray], size: np.ndarray
    ) -> np.ndarray:
        """Return each token's loss in bits, given the counts of the n-grams ending at it, lowest order first."""
        probs = (counts[0] + 1) / (size + self.vocabulary.size)
        # The start context and the end token both occur once per document, so they have the same count.
        n_docs = counts[0][tokens.offsets[1:] - 1]
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[tokens.firsts] = n_docs
            probs = (ngram_counts + self.prior * probs) / (context_counts + self.prior)
        return -np.log2(probs)


def _query_buckets(
    requests: DataFrame,
    askers: int,
    fan_in: int,
    respond: Callable[["_Pool"], pa.Table],
    schema: str,
) -> DataFrame:
    """Return each bucket's response to each requester, tree-aggregating requests in groups of about ``fan_in``."""
    n_groups = ceil(askers / fan_in)
    if n_groups <= 1:
        return requests.groupBy("bucket").applyInArrow(
            lambda group: respond(_Pool(group)), schema
        )
    salted = materialize(requests).withColumn(
        "delegate", pmod(xxhash64("asker"), lit(n_groups))
    )
    grouped = salted.groupBy("bucket", "delegate")
    merged_requests = grouped.applyInArrow(
        lambda group: _Pool(group).joint_request(), requests.schema
    )
    responses = materialize(
        _query_buckets(merged_requests, n_groups, fan_in, respond, schema)
    ).groupBy("bucket", "asker")
    return grouped.cogroup(responses).applyInArrow(
        lambda group, response: _Pool(group).pass_on(response), schema
    )


class _Pool:
    """A group of requests to one bucket, with their keys deduplicated and sorted."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        self._asked = varints.unpack_ascending(requests["keys"].combine_chunks())
        encoded = pa.array(self._asked.values).dictionary_encode()
        self._keys, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        self._entries = ranks[encoded.indices.to_numpy()]

    def totals(self) -> pa.Table:
        """Return each key's total count in both models. The pool must hold all of the bucket's requests."""
        return self._share_out({name: self._sums(name) for name in _MODELS})

    def ranks(self) -> pa.Table:
        """Return each token's one-based frequency rank (0 if it occurs once) and the number ranked (``known``).

        The pool must hold all of the bucket's requests.
        """
        counts = self._sums("uses")
        n_known = np.count_nonzero(counts > 1)
        ranks = np.zeros(len(counts), np.int64)
        ranks[_argsort_by_frequency(counts)[:n_known]] = np.arange(1, n_known + 1)
        return self._share_out({"ranks": ranks}, known=n_known)

    def joint_request(self) -> pa.Table:
        """Merge the requests into one for the next level of the aggregation tree."""
        columns = {
            "asker": self._requests["delegate"][:1],
            "bucket": self._requests["bucket"][:1],
        }
        columns["keys"] = varints.pack_ascending(_to_single_row(self._keys))
        count_columns = self._requests.drop_columns([*columns, "delegate"]).column_names
        return pa.table(
            columns
            | {
                name: varints.pack(_to_single_row(self._sums(name)))
                for name in count_columns
            }
        )

    def pass_on(self, response: pa.Table) -> pa.Table:
        """Split the response to the merged request into one response per original request."""
        by_key, scalars = {}, {}
        for name in response.drop_columns(["asker", "bucket"]).column_names:
            if pa.types.is_integer(response[name].type):
                scalars[name] = response[name][0].as_py()
            else:
                by_key[name] = varints.unpack(response[name].combine_chunks()).values
        return self._share_out(by_key, **scalars)

    def _sums(self, name: str) -> np.ndarray:
        return np.bincount(
            self._entries, varints.unpack(self._requests[name].combine_chunks()).values
        ).astype(np.int64)

    def _share_out(self, by_key: dict[str, np.ndarray], **scalars: int) -> pa.Table:
        columns = {"asker": self._requests["asker"], "bucket": self._requests["bucket"]}
        columns |= {
            name: varints.pack(Ragged(by_key[name][self._entries], self._asked.offsets))
            for name in by_key
        }
        return pa.table(
            columns
            | {
                name: np.full(len(self._requests), scalars[name], np.int64)
                for name in scalars
            }
        )
