"""Near-duplicate detection with SimHash and an anchor-point similarity join (Afrati et al., ICDE 2012).

The anchors are Hamming codewords: bit strings whose set-bit positions XOR to zero. That XOR, the
syndrome, identifies the bit to flip to reach an anchor, so the covering radius is 1 and every
fingerprint has a home anchor at most one bit away. A fingerprint within `max_distance` of another
is within `1 + max_distance` of the other's home anchor. Each fingerprint is therefore replicated to
all anchors within that radius and compared with the fingerprints assigned to them.

Fingerprints are deduplicated before the join. Each anchor then has at most 64 assigned fingerprints
and a bounded number of replicas, so the work is linear in the corpus size and there are no hot keys.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.functions.sql import aggregate, over
from dwellwatch.llm.batches import make_text_udf
from dwellwatch.llm.components import connected_components
from dwellwatch.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_EXPRS
from dwellwatch.session import get_parallelism
from dwellwatch.sources.scratch import checkpoint

SEED = 42
COVERING_RADIUS = 1

_SHINGLES_PER_BATCH = 2**16
# Limits the size of the broadcast table of bit-flip masks that map a fingerprint to its anchors.
_MAX_FLIP_PATTERNS = 2**20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH], axis=1).sum(
            axis=0, dtype=np.int32
        )
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, code_bits: int = 64
) -> DataFrame:
    """Return the unique pairs `one, other` of distinct fingerprints within Hamming distance `max_distance`.

    The code covers the lowest `code_bits` bits. At distance 2, a fingerprint has 684 anchors in range
    with 64 bits and 172 with 32 bits; at distance 3, it has 10,612 and 1,295. The result is the same,
    but the number of fingerprints per anchor is only bounded with 64 bits.
    """
    if code_bits not in (8, 16, 32, 64):
        raise ValueError("code_bits must be 8, 16, 32 or 64")
    parity_exprs = (
        f"shiftleft(bit_count(word & {_mask(bit for bit in range(code_bits) if bit >> shift & 1)}L) & 1, {shift})"
        for shift in range(code_bits.bit_length() - 1)
    )
    anchored = checkpoint(
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", f"fingerprint & {_mask(range(code_bits))}L AS word")
        .selectExpr("*", f"{' + '.join(parity_exprs)} AS syndrome")
        .selectExpr(
            "*", "if(syndrome = 0, word, word ^ shiftleft(1L, syndrome)) AS home"
        )
    )
    # Both join sides store only their XOR with the anchor, which is mostly zeros and compresses well.
    home_rows = anchored.selectExpr("home AS anchor", "fingerprint ^ home AS resident")
    replicas = (
        anchored.repartition(get_parallelism(anchored.sparkSession), "fingerprint")
        .join(
            F.broadcast(
                _build_syndrome_table(
                    anchored.sparkSession, code_bits, COVERING_RADIUS + max_distance
                )
            ),
            "syndrome",
        )
        .selectExpr("fingerprint", "word", "home", "explode(flips) AS flip")
        # A pair would match at both home anchors, so only replicate to the higher one.
        .where("word ^ flip >= home")
        .selectExpr("word ^ flip AS anchor", "fingerprint ^ word ^ flip AS visitor")
    )
    within_distance = F.expr(
        f"bit_count(visitor ^ resident) BETWEEN 1 AND {max_distance}"
    )
    matches = replicas.join(home_rows.hint("merge"), "anchor").where(within_distance)
    pair_exprs = "anchor ^ visitor, anchor ^ resident"
    return matches.selectExpr(
        f"least({pair_exprs}) AS one", f"greatest({pair_exprs}) AS other"
    ).distinct()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code_bits: int = 64,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id, fingerprint, component_id` for each input row.

    `component_id` is the smallest id in the row's connected component of similar fingerprints.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one
    shingle, and tied bits are set to 0. Null and blank texts get fingerprint 0, which is matched like any
    other; long texts are not truncated. Duplicate rows are preserved. Rows with a null id are clustered
    normally, but `component_id` is null only if no member has an id. Other columns are ignored, and
    empty input gives empty output.
    """
    members, representatives = _cluster_fingerprints(
        documents, shingle_words, max_distance, code_bits
    )
    return members.join(representatives, "root").selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code_bits: int = 64,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `group_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    _, representatives = _cluster_fingerprints(
        documents, shingle_words, max_distance, code_bits
    )
    keyed_docs = documents.selectExpr(*DOCUMENT_KEY_EXPRS, "struct(*) AS original")
    representative_docs = keyed_docs.join(
        representatives.select("leader.*"), list(DOCUMENT_KEY), "left_semi"
    )
    ranked = representative_docs.withColumn(
        "details", F.to_json(F.col("original").dropFields("text"))
    ).selectExpr("original", f"row_number() {over(DOCUMENT_KEY, ['details'])} AS copy")
    return ranked.where("copy = 1").select("original.*")


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int, code_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows labeled with their cluster's `root` fingerprint, and each cluster's first document (`leader`).

    Every join is between checkpoints, so adaptive query execution can split partitions skewed by duplicates.
    """
    simhash_udf = make_text_udf(
        lambda texts: [fingerprint(text.lower(), shingle_words) for text in texts],
        "BIGINT",
    )
    fingerprints = checkpoint(
        documents.select(
            "doc_id",
            *map(F.expr, DOCUMENT_KEY_EXPRS),
            simhash_udf("text").alias("fingerprint"),
        )
    )
    components = connected_components(
        find_similar_pairs(fingerprints, max_distance, code_bits)
    )
    members = checkpoint(
        fingerprints.join(components, F.expr("fingerprint = node"), "left").selectExpr(
            *fingerprints.columns, "coalesce(root, fingerprint) AS root"
        )
    )
    return members, checkpoint(
        aggregate(members, ["root"], "min(struct(doc, version, doc_id)) AS leader")
    )


def _mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _build_syndrome_table(
    spark: SparkSession, code_bits: int, radius: int
) -> DataFrame:
    """Map each `syndrome` to the XOR masks (`flips`) of at most `radius` bits that produce an anchor."""
    if (
        sum(math.comb(code_bits, weight) for weight in range(radius + 1))
        > _MAX_FLIP_PATTERNS
    ):
        raise ValueError(
            "too many anchors lie within this distance; lower max_distance or code_bits"
        )
    flip_masks = defaultdict(list)
    for weight in range(radius + 1):
        for bits in combinations(range(code_bits), weight):
            flip_masks[reduce(operator.xor, bits, 0)].append(_mask(bits))
    return spark.createDataFrame(
        pa.table({"syndrome": list(flip_masks), "flips": list(flip_masks.values())})
    )
