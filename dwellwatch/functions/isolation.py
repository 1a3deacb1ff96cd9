"""The array steps of an isolation forest (Liu, Ting and Zhou, ICDM 2008), run inside tasks.

All trees of a forest advance together, one level at a time, and their nodes are listed in that
order: the roots, then for each level the first children of its split nodes and then the second
ones. A node is a feature and a value. The value is the threshold of a numeric split, the category
that a categorical split sets apart (which is what any threshold on a one-hot column does), or
the number of rows in a leaf.

A matrix here has one line per feature, the categorical codes first, and one column per row.
"""

import zlib
from itertools import pairwise

import numpy as np

LEAF = -1
# Path lengths are summed as integers of this scale, so a score never depends on its batch.
_PATH_SCALE = 2**40
# Rows walked through the trees at once; sized for the processor's cache.
_BLOCK_ROWS = 1024
# Up to this size, a call of the generator for each sample costs more than its draws.
_SMALL_SAMPLE = 500
# The most bits that one of the `_sort_keys` takes.
_KEY_BITS = 40
# How compressed nodes begin. Plain ones begin with a feature, and none has so high a number.
_ZLIB_MARK = 0x78
_EACH_BYTE = 0x0101010101010101
# For each byte, the positions of its set bits and then those of the others.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


def _at(array, positions, axis=None):
    """Look up positions that are known to be valid; this mode is NumPy's fastest by far."""
    return array.take(positions, axis, mode="wrap")


def _encode_sort_keys(columns, numbers):
    """Integers that are ordered like these pairs of a column and a single-precision number."""
    bits = numbers.view(np.int32).astype(np.int64)
    return (columns << 32) + np.where(bits < 0, -(2**31) - bits, bits)


def _factorize_keys(keys):
    """Where each of the distinct `_sort_keys` first stands, in their order, and the rank of every key among them."""
    n_bits = keys.size.bit_length()
    if n_bits + _KEY_BITS < 64:
        # Sorting the keys with their positions attached is several times faster than an indirect sort.
        order = np.sort((keys << n_bits) + np.arange(keys.size)) & ((1 << n_bits) - 1)
    else:
        order = keys.argsort(kind="stable")
    ordered = _at(keys, order)
    is_first = np.ones(keys.size, bool)
    ranks = np.empty(keys.size, np.intp)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    ranks[order] = is_first.cumsum() - 1
    return order.compress(is_first), ranks


class _PackedRanks:
    """Each row's numeric ranks in one `word`, of which they take `n_bits`. A column has its `widths` and `shifts`."""

    def __init__(self, numbers):
        keys = _encode_sort_keys(np.arange(len(numbers))[:, None], numbers).ravel()
        firsts, ranks = _factorize_keys(keys)
        counts = np.bincount(firsts // numbers.shape[1])
        self._numbers = _at(numbers, firsts)
        self._keys = _at(keys, firsts)
        self._starts = counts.cumsum() - counts
        self.widths = np.array(
            [(count - 1).bit_length() for count in counts.tolist()], np.uint64
        )
        self.shifts, self.n_bits = np.cumsum(self.widths) - self.widths, int(
            self.widths.sum()
        )
        if self.n_bits > 64:
            raise OverflowError(
                "the ranks of the numeric features take more than one word"
            )
        ranks = ranks.reshape(numbers.shape) - self._starts[:, None]
        self.word = np.bitwise_or.reduce(ranks.view(np.uint64) << self.shifts[:, None])

    def cut(self, columns, lowest, highest, shares):
        """The thresholds at these shares of the way between two masked words, and the least such word above each."""
        shifts = _at(self.shifts, columns)
        starts = _at(self._starts, columns)
        low, high = (
            _at(self._numbers, (word >> shifts).view(np.int64) + starts)
            for word in (lowest, highest)
        )
        cut = low + shares * (high - low)
        cut = np.where(cut < high, cut, low)
        return (
            cut,
            (
                self._keys.searchsorted(_encode_sort_keys(columns, cut), "right")
                - starts
            ).astype(np.uint64)
            << shifts,
        )


def _one_hot_columns(codes, samples):
    """The one-hot columns that each drawn row sets, and each tree's feature and code per column.

    A tree has columns only for the categories in its own sample, so a vocabulary of any size fits.
    """
    known, codes = np.unique(codes, return_inverse=True)
    width = known.size
    labels = _at(codes + width * np.arange(len(codes))[:, None], samples, axis=1)
    labels += width * len(codes) * np.arange(len(samples))[:, None]
    drawn = np.zeros((len(samples), width * len(codes)), bool)
    drawn.ravel()[labels] = True
    columns = _at(np.cumsum(drawn, axis=1, dtype=np.uint64) - 1, labels).reshape(
        len(codes), -1
    )
    feature, code = np.divmod(
        np.argsort(~drawn, axis=1, kind="stable")[:, : int(columns.max()) + 1], width
    )
    return columns, feature, known[code]


def _pack_samples(codes, ranks, samples):
    """The drawn rows as lines of words, ranks first, and each tree's feature and code per one-hot column.

    If all categories fit into the first word, the trees share their columns, and each row is packed only once.
    """
    is_shared = ranks.n_bits + (np.ptp(codes, axis=1) + 1).sum() <= 64
    packed = np.arange(codes.shape[1])[None] if is_shared else samples
    hot, feature, code = _one_hot_columns(codes, packed)
    bits = hot + ranks.n_bits
    n_bits = ranks.n_bits + code.shape[1]
    # Shifting by 64 or more gives 0, so each bit lands in exactly one word.
    words = np.array(
        [np.bitwise_or.reduce(1 << (bits - at)) for at in range(0, n_bits, 64)]
    )
    words[0] |= _at(ranks.word, packed.ravel())
    if not is_shared:
        return words, feature, code
    return _at(words, samples.ravel(), axis=1), *(
        table.repeat(len(samples), axis=0) for table in (feature, code)
    )


def draw_samples(n_rows, n_trees, sample_size, rng):
    """One line per tree: the positions of the rows it is grown on, drawn without replacement.

    This is Floyd's method, for all trees at once. Each step draws up to a `highest` position, which rises by one,
    and takes that position instead if the drawn one is in the sample already.
    """
    if sample_size > _SMALL_SAMPLE:
        return np.array(
            [
                rng.choice(n_rows, sample_size, False, shuffle=False)
                for _ in range(n_trees)
            ]
        )
    highest = np.arange(n_rows - sample_size, n_rows)
    drawn = rng.integers(0, highest, (n_trees, sample_size), endpoint=True)
    if n_rows == sample_size:
        return np.tile(highest, (n_trees, 1))
    n_bits = sample_size.bit_length()
    is_taken = np.zeros(drawn.size, bool)
    ordered = np.sort((drawn << n_bits) + np.arange(sample_size))
    positions = ordered >> n_bits
    is_repeat = np.zeros(drawn.shape, bool)
    np.equal(positions[:, 1:], positions[:, :-1], out=is_repeat[:, 1:])
    repeats = np.flatnonzero(is_repeat)
    is_taken[
        repeats // sample_size * sample_size
        + (_at(ordered, repeats) & ((1 << n_bits) - 1))
    ] = True
    # A position is also in the sample if an earlier step had to fall back on it.
    steps = np.flatnonzero(drawn >= highest[0])
    earlier = steps // sample_size * sample_size + (_at(drawn, steps) - highest[0])
    while (
        found := steps.compress(_at(is_taken, earlier) & ~_at(is_taken, steps))
    ).size:
        is_taken[found] = True
    return drawn + is_taken.reshape(drawn.shape) * (highest - drawn)


def grow_trees(matrix, n_categorical, samples, rng):
    """Grow a tree on each line of `samples`; returns the features and values of all nodes.

    A node is split on one of the numeric or one-hot columns that vary in it, drawn evenly. The
    columns are packed into words, so that a few bitwise reductions show which ones do. The words are all
    that moves from level to level: masked to one column, they are ordered like its values.
    """
    n_trees, sample_size = samples.shape
    ranks = _PackedRanks(matrix[n_categorical:].astype(np.float32, copy=False))
    words, hot_feature, hot_code = _pack_samples(matrix[:n_categorical], ranks, samples)
    n_numeric = ranks.widths.size
    n_hot = hot_code.shape[1]
    widths = np.append(ranks.widths, np.ones(n_hot, np.uint64))
    # Both tables end with an entry for a node that is not split: no column, and so no bits.
    column_of = np.append(np.repeat(np.arange(widths.size), widths.astype(np.intp)), -1)
    masks = np.zeros((len(words), widths.size + 1), np.uint64)
    masks[:, :-1] = [
        ((1 << widths) - 1) << (np.cumsum(widths) - widths - 64 * at)
        for at in range(len(words))
    ]
    lower_bits = np.bitwise_or.reduce(masks & (masks >> 1), axis=1)

    trees = np.arange(n_trees)
    sizes = np.full(n_trees, sample_size)
    features, values = [], []
    for _ in range((sample_size - 1).bit_length()):
        starts = sizes.cumsum() - sizes
        differ = _differing_bits(words, starts)
        # A difference in any bit of a column carries into its highest, which then stands for it.
        column = _at(
            column_of,
            _sample_set_bit(
                ((differ & lower_bits) + lower_bits | differ) & ~lower_bits, rng
            ),
        )
        splits, is_hot = column >= 0, column >= n_numeric

        masked = words & _at(masks, column, axis=1).repeat(sizes, axis=1)
        cell = masked[0] if len(words) == 1 else masked.max(axis=0)
        lowest, limit = np.minimum.reduceat(cell, starts), np.maximum.reduceat(
            cell, starts
        )
        slot = trees * n_hot + np.maximum(column - n_numeric, 0)
        feature = np.where(is_hot, _at(hot_feature, slot), LEAF)
        value = np.where(is_hot, _at(hot_code, slot), sizes.astype(np.float32))
        numeric, shares = np.flatnonzero(splits ^ is_hot), rng.random(
            sizes.size, np.float32
        )
        feature[numeric] = n_categorical + _at(column, numeric)
        value[numeric], limit[numeric] = ranks.cut(
            *(_at(line, numeric) for line in (column, lowest, limit, shares))
        )
        features.append(feature)
        values.append(value)

        # In a leaf the cells and the limit are 0, so its rows go to neither child.
        first = cell < limit.repeat(sizes)
        parents = np.flatnonzero(splits)
        n_first = _at(
            np.add.reduceat(
                first.view(np.uint8), starts, dtype=np.min_scalar_type(sample_size - 1)
            ),
            parents,
        )
        sizes = np.concatenate([n_first, _at(sizes, parents) - n_first])
        trees = np.concatenate([_at(trees, parents)] * 2)
        if 2 ** len(features) < sample_size:
            words = _at(
                words,
                np.concatenate([*first.nonzero(), *((cell != 0) & ~first).nonzero()]),
                axis=1,
            )
    features.append(np.full(sizes.size, LEAF))
    values.append(sizes)
    return np.concatenate(features).astype("i1"), np.concatenate(values).astype("<f4")


def _differing_bits(words, starts):
    """For each node, whose rows begin at one of `starts`, the bits in which they are not all alike."""
    steps = np.empty_like(words)
    np.bitwise_xor(words[:, 1:], words[:, :-1], out=steps[:, 1:])
    steps[:, starts] = 0
    return np.ascontiguousarray(np.bitwise_or.reduceat(steps, starts, axis=1).T, "<u8")


def _sample_set_bit(allowed, rng):
    """For each line of words, the position of one of its set bits, or -1 if it has none."""
    counts = np.bitwise_count(allowed).astype(np.intp)
    n_set = counts.sum(axis=1)
    picks = (rng.random(n_set.size) * n_set).astype(np.intp)
    word, offset = allowed[:, 0], 0
    for at in range(1, allowed.shape[1]):
        later = (offset == 64 * (at - 1)) & (picks >= counts[:, at - 1])
        picks -= counts[:, at - 1] * later
        word = np.where(later, allowed[:, at], word)
        offset = offset + 64 * later
    return np.where(n_set > 0, offset + _nth_set_bit(word, picks.view(np.uint64)), -1)


def _nth_set_bit(words, n):
    """The position of the set bit in each word that has `n` others below it."""
    # The product holds in each byte the number of set bits up to there; all eight are compared with `n` at once.
    totals = (
        np.bitwise_count(np.ascontiguousarray(words).view(np.uint8)).view(np.uint64)
        * _EACH_BYTE
    )
    shift = (
        np.bitwise_count(((n | 128) * _EACH_BYTE - totals) & (128 * _EACH_BYTE)).astype(
            np.uint64
        )
        << 3
    )
    within = n - ((totals << 8 >> shift) & 255)
    return shift.view(np.int64) + _at(
        _SET_BITS, (((words >> shift & 255) << 3) + within).view(np.int64)
    )


def _compress_array(array):
    deflater = zlib.compressobj(strategy=zlib.Z_RLE)
    return deflater.compress(array.tobytes()) + deflater.flush()


def serialize_nodes(features, values):
    """The nodes as two compressed byte strings. Values are listed by feature, one byte of all at a time."""
    planes = (
        values[np.argsort(features, kind="stable")]
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T
    )
    return _compress_array(features), _compress_array(planes)


def deserialize_nodes(packed_features, packed_values):
    """The nodes that `pack` was given, or those of a forest that was stored as two plain arrays."""
    if packed_features[0] != _ZLIB_MARK:
        return np.frombuffer(packed_features, "i1"), np.frombuffer(packed_values, "<f4")
    features = np.frombuffer(zlib.decompress(packed_features), "i1")
    planes = np.frombuffer(zlib.decompress(packed_values), np.uint8).reshape(
        -1, features.size
    )
    values = np.empty(features.size, "<f4")
    values[np.argsort(features, kind="stable")] = (
        np.stack(planes, axis=1).view("<f4").ravel()
    )
    return features, values


def expected_depth(size):
    """The mean number of further splits that would isolate one of `size` rows."""
    large = np.maximum(size, 3).astype(np.float64)
    estimate = 2 * (np.log(large - 1) + np.euler_gamma) - 2 * (large - 1) / large
    return np.where(size > 2, estimate, size - 1)


class _SplitConditions:
    """The tests that some splits make. Splits that agree in feature and value share one."""

    def __init__(self, features, values, n_categorical):
        firsts, self._numbers = _factorize_keys(
            _encode_sort_keys(features.astype(np.int64), values)
        )
        self._values = _at(values, firsts)[:, None]
        self._n_categorical = n_categorical
        self._bounds = [0, *np.bincount(_at(features, firsts)).cumsum().tolist()]

    def passed_by(self, block):
        """For each split, the rows that it would send to its second child: a line of words, with one bit per row."""
        block = np.hstack(
            [block, np.zeros((len(block), -block.shape[1] % 64), block.dtype)]
        )
        passed = np.empty((len(self._values), block.shape[1]), bool)
        for feature, (start, end) in enumerate(pairwise(self._bounds)):
            compare = np.equal if feature < self._n_categorical else np.greater
            compare(block[feature], self._values[start:end], out=passed[start:end])
        return _at(
            np.packbits(passed).view(np.uint64).reshape(-1, block.shape[1] // 64),
            self._numbers,
            axis=0,
        )


class _TreePaths:
    """The ways down the trees. A route is a tree's number and then a bit for each level, 1 for the second child."""

    def __init__(self, n_trees, sample_size, features, values):
        # For each level that has splits, their places in it.
        self._levels = []
        is_split = features != LEAF
        start = 0
        end = n_trees
        while end < features.size:
            self._levels += is_split[start:end].nonzero()
            start, end = end, end + 2 * self._levels[-1].size
        height = len(self._levels)
        n_splits = np.array([level.size for level in self._levels], np.intp)
        routes = [np.arange(n_trees) << height]
        for depth, level in enumerate(self._levels, start=1):
            above = _at(routes[-1], level)
            routes.append(np.concatenate([above, above + (1 << (height - depth))]))
        self._roots = routes[0][:, None]
        routes = np.concatenate(routes)
        depths = np.arange(height + 1).repeat([n_trees, *(2 * n_splits)])
        (splits,), (leaves,) = is_split.nonzero(), (~is_split).nonzero()

        depth_left = _at(
            expected_depth(np.arange(sample_size + 1)),
            _at(values, leaves).astype(np.intp),
        )
        self._lengths = np.zeros(n_trees << height, np.int64)
        self._lengths[_at(routes, leaves)] = np.rint(
            (_at(depths, leaves) + depth_left) * _PATH_SCALE
        ).astype(np.int64)

        # A tier is one level of one tree. A row meets at most one of its splits.
        tiers = _at(depths * n_trees + (routes >> height), splits)
        self._by_tier = tiers.astype(np.min_scalar_type(height * n_trees)).argsort(
            kind="stable"
        )
        counts = np.bincount(tiers)
        (self._tiers,) = counts.nonzero()
        self._tier_starts = _at(counts.cumsum() - counts, self._tiers)

    def total_lengths(self, passed, n_rows):
        """Each row's path lengths, summed over the trees. `passed` is cut down to the rows that reach each split."""
        height = len(self._levels)
        n_trees = len(self._roots)
        n_words = passed.shape[1]
        reached = ~np.zeros((n_trees, n_words), np.uint64)
        start = 0
        for level in self._levels:
            rows = _at(reached, level, axis=0)
            second = passed[start : start + level.size]
            second &= rows
            rows ^= second
            reached = np.concatenate([rows, second])
            start = start + level.size
        turns = np.zeros((height * n_trees, n_words), np.uint64)
        turns[self._tiers] = np.bitwise_or.reduceat(
            _at(passed, self._by_tier, axis=0), self._tier_starts
        )
        taken = np.zeros((n_trees, 64 * n_words), np.min_scalar_type(2**height - 1))
        for bits in turns.view(np.uint8).reshape(height, n_trees, 8 * n_words):
            taken += taken
            taken += np.unpackbits(bits).reshape(taken.shape)
        return _at(self._lengths, taken[:, :n_rows] + self._roots).sum(axis=0)


def score(matrix, n_categorical, n_trees, sample_size, features, values):
    """The anomaly score of each row: between 0 and 1, and higher the sooner it is isolated.

    The rows that reach a node are a set of bits, so one operation takes 64 of them through its split.
    """
    routes, (splits,) = (
        _TreePaths(n_trees, sample_size, features, values),
        (features != LEAF).nonzero(),
    )
    tests = _SplitConditions(_at(features, splits), _at(values, splits), n_categorical)
    totals = np.empty(matrix.shape[1], dtype=np.int64)
    for first in range(0, matrix.shape[1], _BLOCK_ROWS):
        block = matrix[:, first : first + _BLOCK_ROWS].astype(np.float32, copy=False)
        totals[first : first + _BLOCK_ROWS] = routes.total_lengths(
            tests.passed_by(block), block.shape[1]
        )
    typical = n_trees * np.rint(expected_depth(sample_size) * _PATH_SCALE)
    return np.exp2(-totals / typical)
