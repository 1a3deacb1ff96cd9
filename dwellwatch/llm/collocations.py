"""Collocation extraction from exact phrase counts over the whole corpus.

Every word starts a suffix, truncated at the maximum phrase length or the end of its clause. Suffixes are
hash-partitioned by prefix into routes, so that occurrences of a phrase are co-located, and each route is
counted with `multikey` quicksort. Rare phrases, which are the vast majority, are never enumerated.

The routing key is the shortest prefix that is not a hot key; a suffix whose prefixes are all hot is salted.
Hot prefixes therefore get partial counts, which are summed afterwards. Hot keys are detected by sampling,
which affects only how the work is distributed, never the counts.

Each word appears in several suffixes, so the sample's most frequent words are shuffled as one- or two-byte codes.
With more routes, fewer suffixes of a chunk share each one, so per-row overhead is kept low; see `parcels`.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dwellwatch.functions.sql import ROWS_BEFORE_CURRENT, aggregate, over
from dwellwatch.llm.batches import (
    combine_hashes,
    offsets,
    find_run_starts,
    iter_text_chunks,
    hash_words,
)
from dwellwatch.llm.crowds import Crowds, to_hash_buckets
from dwellwatch.llm.multikey import find_frequent_prefixes
from dwellwatch.llm.parcels import (
    joined,
    encode_suffix_metadata,
    serialize_suffixes,
    deserialize_suffixes,
)
from dwellwatch.session import get_parallelism
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _CLAUSE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_CLAUSE_DELIMITERS),
)
_WORD_BYTE_PATTERN = b"[^ \t%s]" % _CLAUSE_DELIMITERS
# Dictionary codes start with a byte that never occurs in a normalised word, and contain no spaces.
_UNUSED_BYTES = [byte for byte in range(256) if _NORMALIZATION_TABLE[byte] != byte]
_SINGLE_BYTE_CODES = [bytes([lead]) for lead in _UNUSED_BYTES]
_SINGLE_BYTE_CODES += [
    bytes([lead, byte])
    for lead in _UNUSED_BYTES
    for byte in range(256)
    if byte != ord(" ")
]
# Longer words are not encoded, which keeps the dictionary sent to every task under a megabyte.
_MAX_CODED_BYTES = 64
# Expected number of sampled suffixes per full route. A prefix with a quarter of that count is a hot key.
_SAMPLES_PER_PARTITION = 64
# Scale the task count with the corpus, rather than the task size, up to what the driver can track.
_ROUTES_PER_TASK, _MAX_TASKS = 32, 200_000
# Resolution of the score histogram, in bins per factor of e.
_BINS_PER_LOG_UNIT = 100
_SCORE_COLUMNS = ("phrase", "a", "l", "r", "n", "score")
_SUFFIX_BATCH_SCHEMA = "route BIGINT, lang STRING, suffixes BINARY"
_PHRASE_COUNT_SCHEMA = "lang STRING, phrase BINARY, n_words INT, times BIGINT"


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    route_suffixes: int = 250_000,
) -> DataFrame:
    """Return `lang, phrase, n_words, times` for phrases occurring at least `min_count` times in `lang, text` rows.

    Texts are split into clauses on `.,;:!?` and line breaks, then into words on spaces and tabs, with ASCII
    letters lowercased. A phrase is 1 to `max_words` consecutive words of a clause; occurrences may overlap.
    Each language with at least one word also gets an empty phrase that holds its total word count.
    `route_suffixes` is roughly how many suffixes a task sorts at once, and does not affect the result.

    A null language becomes `UNKNOWN_LANGUAGE`. Null and empty texts have no words, and long texts are not
    truncated. Duplicate rows are all counted. Other columns are ignored; empty input gives empty output.
    """
    if not 1 <= max_words <= 100 or min(min_count, route_suffixes) < 1:
        raise ValueError(
            "a phrase has 1 to 100 words, and the other limits must be at least 1"
        )
    texts = documents.selectExpr(
        f"coalesce(lang, '{UNKNOWN_LANGUAGE}') AS lang", "text"
    )
    routing = _Routing.measure(texts, max_words, route_suffixes)
    suffix_batches = texts.mapInArrow(routing.parcels, _SUFFIX_BATCH_SCHEMA)
    n_tasks = min(routing.n_routes // _ROUTES_PER_TASK, _MAX_TASKS)
    routes = suffix_batches.repartition(
        max(n_tasks, get_parallelism(documents.sparkSession)), "route"
    ).groupBy("route")
    subtotals = routes.applyInArrow(
        _make_partition_counter(max_words, min_count, routing.coded),
        _PHRASE_COUNT_SCHEMA,
    )
    counts = aggregate(
        subtotals,
        ["lang", "string(phrase) AS phrase", "n_words"],
        "sum(times) AS times",
    )
    return counts.where(f"times >= {min_count} OR n_words = 0")


def score_phrases(counts: DataFrame, absorbed_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases from `count_phrases`, returning `lang, phrase, a, l, r, n, score`.

    `a` is the phrase count and `n` is the language's total word count. Each split point gives two parts with
    counts `l` and `r`, and a Dice coefficient in integer millionths. `score` is the minimum coefficient, with
    ties going to the earliest split. A phrase is dropped if a longer phrase containing it has at least
    `absorbed_percent` percent of its count. The arithmetic is exact for all 64-bit counts.
    """
    counts = checkpoint(counts.select("lang", "phrase", "n_words", "times"))
    phrases = counts.where("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "times AS a"
    )

    def slice_phrase(start: str, length: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"

    splits = (
        phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
        .selectExpr(
            "*",
            f"{slice_phrase('1', 'k')} AS head",
            f"{slice_phrase('k + 1', 'n_words')} AS rest",
        )
        .join(
            counts.selectExpr("lang", "phrase AS head", "times AS l"), ["lang", "head"]
        )
        .join(
            counts.selectExpr("lang", "phrase AS rest", "times AS r"), ["lang", "rest"]
        )
    )
    score = "CAST(a AS DECIMAL(20)) * 2000000 div (CAST(l AS DECIMAL(20)) + r)"
    min_scores = aggregate(
        splits,
        ["lang", "phrase", "a"],
        f"min(struct({score} AS score, k, l, r)) AS cut",
    )

    subphrases = phrases.where("n_words > 2").selectExpr(
        "*", "explode(sequence(2, n_words - 1)) AS length"
    )
    subphrases = subphrases.selectExpr(
        "*", "explode(sequence(1, n_words - length + 1)) AS first"
    )
    parent_counts = aggregate(
        subphrases,
        ["lang", f"{slice_phrase('first', 'length')} AS phrase"],
        "max(a) AS longer",
    )
    is_subsumed = f"CAST(longer AS DECIMAL(20)) * 100 >= CAST(a AS DECIMAL(20)) * {absorbed_percent}"
    return (
        min_scores.join(parent_counts, ["lang", "phrase"], "left")
        .where(f"({is_subsumed}) IS NOT TRUE")
        .join(
            checkpoint(counts.where("n_words = 0").selectExpr("lang", "times AS n")),
            "lang",
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_phrases(scored: DataFrame, count: int = 2000) -> DataFrame:
    """Return the top `count` phrases per language from `score_phrases`, with a 1-based `rank`.

    Ties are broken by higher frequency, then by byte order. A score histogram gives each bin its rank offset,
    so only the top bins are sorted, each independently. Bins are first pruned within salted partitions, to
    avoid skew when many phrases tie.
    """
    binned = checkpoint(
        scored.selectExpr(
            "lang", *_SCORE_COLUMNS, f"int(log1p(score) * {_BINS_PER_LOG_UNIT}) AS band"
        )
    )
    bin_offsets = aggregate(
        binned, ["lang", "band"], "count(*) AS n_phrases"
    ).selectExpr(
        "lang",
        "band",
        f"coalesce(sum(n_phrases) {over(['lang'], ['band DESC'], ROWS_BEFORE_CURRENT)}, 0) AS n_better",
    )
    top = binned.join(
        prepare_lookup(bin_offsets.where(f"n_better < {count}")), ["lang", "band"]
    )
    salt = f"pmod(xxhash64(phrase), {get_parallelism(scored.sparkSession)})"
    for partition_keys in (["lang", "band", salt], ["lang", "band"]):
        rank = f"n_better + row_number() {over(partition_keys, ['score DESC', 'a DESC', 'phrase'])} AS rank"
        top = top.drop("rank").selectExpr("*", rank).where(f"rank <= {count}")
    return top.select("lang", "rank", *_SCORE_COLUMNS)


class _Text:
    """Tokenized suffixes for one language. Row d of `tokens` holds the `vocabulary` index of each suffix's word d.

    Short suffixes are padded with -1. Row d of `hashes` is the hash of the language and the prefix through word d.
    """

    def __init__(self, lang: str, texts: list[bytes], max_words: int):
        normalized = (
            b"\n".join([b"", *texts, b""])
            .translate(_NORMALIZATION_TABLE)
            .replace(b"\n", b" \n ")
        )
        words = (
            pc.split_pattern(pa.array([normalized]), " ").flatten().dictionary_encode()
        )
        # The sequence starts with an empty word and a clause delimiter, so these get token ids 0 and 1.
        token_ids = words.indices.to_numpy()
        token_ids = token_ids[token_ids > 0]
        starts = np.flatnonzero(token_ids > 1)
        self.lang = lang
        self.vocabulary = words.dictionary
        self.opens_clause = token_ids[starts - 1] == 1
        self.tokens = token_ids.take(
            starts + np.arange(max_words)[:, None], mode="clip"
        )
        self.tokens[np.logical_or.accumulate(self.tokens == 1)] = -1
        self.hashes = np.append(hash_words(self.vocabulary.to_pylist()), np.uint64(0))[
            self.tokens
        ]
        for depth in range(max_words):
            self.hashes[depth] = combine_hashes(
                self.hashes[depth - 1] if depth else hash_words([lang]),
                self.hashes[depth],
            )

    @classmethod
    def each(
        cls, batches: Iterator[pa.RecordBatch], max_words: int
    ) -> Iterator["_Text"]:
        for chunk, texts in iter_text_chunks(batches):
            yield from cls.per_language(
                zip(chunk["lang"].to_pylist(), texts), max_words
            )

    @classmethod
    def per_language(
        cls, rows: Iterable[tuple[str, bytes]], max_words: int
    ) -> Iterator["_Text"]:
        by_language = defaultdict(list)
        for lang, text in rows:
            by_language[lang].append(text)
        return (
            text
            for pair in by_language.items()
            if (text := cls(*pair, max_words)).tokens.size
        )


@dataclass(frozen=True)
class _Routing:
    """Partitioning plan: the number of routes, the hot prefixes (`crowded`) and the word codebook (`coded`)."""

    max_words: int
    n_routes: int
    crowded: Crowds
    coded: pa.RecordBatch

    @classmethod
    def measure(
        cls, texts: DataFrame, max_words: int, route_suffixes: int
    ) -> "_Routing":
        rate = min(1, _SAMPLES_PER_PARTITION / route_suffixes)
        schema = "mark INT, is_word BOOLEAN, word BINARY"
        sample = checkpoint(
            texts.mapInArrow(partial(_sample_prefix_hashes, max_words, rate), schema)
        )
        bucket_counts = checkpoint(
            aggregate(
                sample, ["mark"], "count(*) AS times", "count_if(is_word) AS n_suffixes"
            )
        )
        (n_sampled,) = bucket_counts.selectExpr("coalesce(sum(n_suffixes), 0)").first()
        n_routes = max(
            math.ceil(n_sampled / rate / route_suffixes),
            get_parallelism(texts.sparkSession),
        )
        hot_keys = Crowds.of(
            bucket_counts.where(f"times >= {rate * route_suffixes / 4}")
        )
        words = aggregate(
            sample.where(f"length(word) BETWEEN 2 AND {_MAX_CODED_BYTES}"),
            ["word"],
            "count(*) AS times",
        )
        top_words = (
            words.orderBy(words.times.desc(), "word")
            .limit(len(_SINGLE_BYTE_CODES))
            .toArrow()["word"]
            .combine_chunks()
        )
        codebook = pa.record_batch(
            {
                "word": top_words,
                "code": pa.array(_SINGLE_BYTE_CODES[: len(top_words)], pa.binary()),
            }
        )
        return cls(max_words, n_routes, hot_keys, codebook)

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per chunk, language and route, holding its deduplicated suffixes and their counts."""
        is_hot_key = self.crowded.tester()
        for text in _Text.each(batches, self.max_words):
            hot_mask = is_hot_key(text.hashes) & (text.tokens >= 0)
            hot_depths = np.logical_and.accumulate(hot_mask).sum(axis=0, dtype=np.int8)
            lengths = (text.tokens >= 0).sum(axis=0, dtype=np.int8)
            route_keys = np.take_along_axis(
                text.hashes, np.minimum(hot_depths, lengths - 1)[None], axis=0
            )[0]
            # The partition id is stable across task retries, so salting is deterministic.
            salt = np.where(hot_depths == lengths, TaskContext.get().partitionId(), 0)
            routes = (combine_hashes(route_keys, salt) >> 32) % self.n_routes

            order = np.argsort(routes << 32 | text.hashes[-1] >> 32)
            is_run_start = np.diff(text.tokens.take(order, axis=1), prepend=-1).any(
                axis=0
            )
            unique = order[is_run_start]
            counts = np.diff(np.flatnonzero(is_run_start), append=len(order))
            metadata = encode_suffix_metadata(
                lengths[unique], counts, hot_depths[unique], self.max_words
            )
            # Suffixes with equal metadata share a label, and adjacent common prefixes compress well.
            pack_order = np.argsort(
                routes[unique] << 32
                | metadata.view(np.uint64) % 256 << 24
                | route_keys[unique] >> 40
            )
            unique = unique[pack_order]
            metadata = metadata[pack_order]
            route_starts = find_run_starts(routes[unique])
            encoded_vocabulary = _replaced(
                text.vocabulary, self.coded["word"], self.coded["code"]
            )
            packed = serialize_suffixes(
                text.tokens.take(unique, axis=1).T,
                metadata,
                route_starts,
                encoded_vocabulary,
            )
            columns = [
                routes[unique[route_starts]].view(np.int64),
                pa.repeat(text.lang, len(route_starts)),
                packed,
            ]
            yield pa.record_batch(columns, ["route", "lang", "suffixes"])


def _sample_prefix_hashes(
    max_words: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes and yield the hash bucket and last word of each of their prefixes."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for chunk, texts in iter_text_chunks(batches):
        langs = chunk["lang"].to_pylist()
        sampled = (
            (langs[row], suffix)
            for row, suffix in _sample_suffixes(texts, max_words, rate, rng)
        )
        for text in _Text.per_language(sampled, max_words):
            depth, suffix = np.nonzero((text.tokens >= 0) & text.opens_clause)
            buckets = to_hash_buckets(text.hashes[depth, suffix])
            words = text.vocabulary.take(text.tokens[depth, suffix])
            yield pa.record_batch(
                [buckets, depth == 0, words], ["mark", "is_word", "word"]
            )


def _sample_suffixes(
    texts: list[bytes], max_words: int, rate: float, rng: np.random.Generator
) -> Iterator[tuple[int, bytes]]:
    """Sample each suffix with probability `rate`, yielding (text index, suffix) pairs.

    Samples byte offsets and keeps those that start a word, which avoids tokenizing the full texts.
    """
    match_suffix = re.compile(
        b"(?<!%s)(?:%s++[ \t]*+){1,%d}"
        % (_WORD_BYTE_PATTERN, _WORD_BYTE_PATTERN, max_words)
    ).match
    starts = offsets(list(map(len, texts)))
    positions = rng.choice(
        starts[-1], rng.binomial(starts[-1], rate), replace=False, shuffle=False
    )
    rows = np.searchsorted(starts, positions, side="right") - 1
    for row, position in zip(rows.tolist(), (positions - starts[rows]).tolist()):
        if match := match_suffix(texts[row], position):
            yield row, match[0]


def _make_partition_counter(
    max_words: int, min_count: int, codebook: pa.RecordBatch
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that counts a route's frequent phrases, with partial counts for hot prefixes."""

    def count_partition(suffix_batches: pa.Table) -> pa.Table:
        suffix_batches = suffix_batches.sort_by("lang").combine_chunks().to_batches()[0]
        suffixes, encoded_vocabulary, batch_indices = deserialize_suffixes(
            suffix_batches["suffixes"], max_words
        )
        vocabulary = _replaced(encoded_vocabulary, codebook["code"], codebook["word"])
        languages = suffix_batches["lang"].dictionary_encode().take(batch_indices)
        starts = offsets(suffixes.lengths)
        group_sizes = np.bincount(languages.indices)
        tables = []
        for n_words, (suffix_indices, counts) in enumerate(
            find_frequent_prefixes(suffixes, group_sizes, min_count)
        ):
            words = vocabulary.take(
                suffixes.tokens[
                    starts[suffix_indices, None] + np.arange(n_words)
                ].ravel()
            )
            columns = {
                "lang": languages.take(suffix_indices).dictionary_decode(),
                "phrase": joined(words, np.arange(len(suffix_indices) + 1) * n_words),
                "n_words": np.full(len(suffix_indices), n_words, np.int32),
                "times": counts,
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    return count_partition


def _replaced(words: pa.Array, old: pa.Array, new: pa.Array) -> pa.Array:
    return pc.coalesce(
        new.cast(words.type).take(pc.index_in(words, value_set=old.cast(words.type))),
        words,
    )
