"""Conversations as training windows under a token budget, with built-in functions only.

A window looks like `<s>[SYS]...[/SYS][INST]...[/INST][ASST]...</s>`, and a turn of any other role like
`[ROLE]name[/ROLE]...[/TURN]`. Where a text holds such a marker, a backslash is put after the bracket,
and one more where it already has some. Escaping is thus reversible and leaves other text alone.

Prefix sums of the turns' tokens place each turn on a grid whose cells fill the budget, less the
system turn and the history. The turns that end in a cell form a window. One that begins too far
before the cell gets a window of its own.

The texts are shuffled once, by conversation and slice of turn numbers, so a very long conversation is
spread over many tasks. The totals of earlier slices make the prefix sums those of the whole conversation,
so slicing changes no window. Only the windows at the seams between slices are shuffled again.
"""

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ALL_PARTITION_ROWS,
    aggregate,
    literal,
    over,
)
from dwellwatch.sources.scratch import prepare_lookup

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

# Without a tokenizer's own count, a token is up to four letters or digits, or any other visible character.
ESTIMATED_TOKENS = f"regexp_count(text, {literal(r'[A-Za-z0-9]{1,4}|\S')})"

_MARKER_TOKENS = 2
_MARKER_LOOKAHEAD = r"(?=\\*/?(?:s>|(?:SYS|INST|ASST|ROLE|TURN)\]))"
_TURN_PATTERN = literal(
    r"(?s)(?:\[ROLE\](.*?)\[/ROLE\]|\[(?:SYS|INST|ASST)\])(.*?)(?:</s>|\[/(?:SYS|INST|TURN)\])"
)
_SLICE_KEY = ("conv", "slice")
_WINDOW_KEY = ("conv", "cell", "alone")
_SUM_EXPRS = {"places": "1", "tokens": "tokens", "chars": "length(block)"}
_IS_SLICE_LOCAL = "is_whole AND before IS NOT NULL"
_SHARED_AGGREGATES = tuple(
    f"first({name}) AS {name}" for name in ("n_places", "system", "fixed_tokens")
)


def escape_markers(text: str) -> str:
    return f"regexp_replace({text}, {literal(rf'[<\[]{_MARKER_LOOKAHEAD}')}, {literal(r'$0\\')})"


def unescape_markers(text: str) -> str:
    return f"regexp_replace({text}, {literal(rf'([<\[])\\{_MARKER_LOOKAHEAD}')}, '$1')"


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: str = ESTIMATED_TOKENS,
    loss_on_end_marker: bool = False,
    slice_turns: int = 4096,
) -> DataFrame:
    """From rows of `conv_id, turn, role, text`, a row per window.

    Its columns are `conv_id`, `first_turn` (the place of its first new turn, from 0), `n_turns` (its
    new turns), `n_repeated` (the turns before them), `is_last`, `n_tokens`, `over_budget`, `text` and
    `loss_spans`. Every turn is new in exactly one window. Only the order of the turn numbers matters, and
    `slice_turns` of them share a task. Later windows repeat an opening system turn, and as many last turns
    of the window before as fit into `history` tokens. The loss spans (`start` from 0 and `length`, in code
    points) cover the new assistant texts only, so no target is learnt twice. `tokens` is a SQL
    expression for a text's tokens, such as a column of exact counts.

    Turns are never cut. A window is `over_budget` only if it holds one new turn that does not fit, or
    if the system turn takes over three quarters of the budget. Null texts and roles are empty. Null
    turn numbers come last. Ties are ordered by role and text, and a repeated row is a further
    turn. Rows with a null `conv_id` form one conversation. Other columns are ignored; no rows give no rows.
    """
    if budget < 4 or history < 0:
        raise ValueError(
            "the budget must be at least 4 tokens, and the history cannot be negative"
        )
    turns = _assign_turn_slices(conversations, tokens, slice_turns)
    layout = _compute_slice_offsets(turns)
    room = f"greatest({budget} - fixed_tokens, {budget // 4})"

    def pieces(join: str) -> DataFrame:
        return _build_window_fragments(
            _numbered(
                turns.repartition(*_SLICE_KEY).join(layout, list(_SLICE_KEY), join)
            )
            .selectExpr(
                "*",
                f"{room} AS room",
                f"{room} - least({history}, {room} div 2) AS stride",
            )
            .selectExpr(
                "*",
                "(greatest(start + tokens - room, 0) + stride - 1) div stride AS cell",
            )
            .selectExpr("*", "cell > 0 AND start < cell * stride AS alone")
        )

    # The layout has only the conversations with a seam.
    spans = (
        pieces("left")
        .where(_IS_SLICE_LOCAL)
        .drop("is_whole")
        .unionByName(_merge_window_fragments(pieces("inner")))
    )
    fitting = f"""filter(before, t -> (t.place > 0 OR system IS NULL)
        AND t.start >= greatest(turns[0].start - {history}, fixed_tokens + span_end - {budget}))"""
    windows = spans.selectExpr(
        "*",
        f"concat({fitting}, turns) AS shown",
        "first_turn > 0 AND system IS NOT NULL AS repeats_system",
    )
    return _render_windows(windows, budget, loss_on_end_marker)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add what each window's `text` says: its new `turns` (`role, text`), and the `targets` under its loss spans.

    Columns of these two names are replaced, and all other columns and all rows stay. A null text gives null turns.
    """
    roles = " ".join(
        f"WHEN startswith(block, '{opener}') THEN '{role}'"
        for role, (opener, _) in ROLE_MARKERS.items()
    )
    role = f"CASE {roles} ELSE {unescape_markers(f'regexp_extract(block, {_TURN_PATTERN}, 1)')} END"
    blocks = f"filter(regexp_extract_all(text, {_TURN_PATTERN}, 0), (block, place) -> place >= n_repeated)"
    turn = f"struct({role} AS role, {unescape_markers(f'regexp_extract(block, {_TURN_PATTERN}, 2)')} AS text)"
    return windows.drop("turns", "targets").selectExpr(
        "*",
        f"transform({blocks}, block -> {turn}) AS turns",
        f"transform(loss_spans, span -> {unescape_markers('substr(text, span.start + 1, span.length)')}) AS targets",
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of the turns and targets that are read back from its windows.

    Comparing them with the source's proves that formatting lost, changed and doubled nothing. A conversation
    of one window is digested where it is. SHA-256 cannot be computed in parts, so this step, unlike the
    formatting, gathers the texts of any other in one row. Other columns are ignored; no rows give no rows.
    """
    texts = parse_windows(windows).selectExpr(
        "conv_id",
        "first_turn",
        "size(turns) AS n_turns",
        "length(text) AS n_chars",
        "first_turn = 0 AND is_last AS is_whole",
        r"concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n')) AS said",
        "concat_ws('', targets) AS learnt",
    )

    def digest(text: str) -> str:
        part = f"struct(first_turn, if(is_whole, sha2({text}, 256), {text}) AS part)"
        joined = f"concat_ws('', sort_array(collect_list({part})).part)"
        return f"if(bool_and(is_whole), {joined}, sha2({joined}, 256))"

    return aggregate(
        texts,
        ["conv_id"],
        "sum(n_turns) AS n_turns",
        f"{digest('said')} AS turns_sha256",
        "sum(length(learnt)) AS loss_chars",
        f"{digest('learnt')} AS loss_sha256",
        "sum(n_chars) AS formatted_chars",
        "count(*) AS n_windows",
    )


def _assign_turn_slices(
    conversations: DataFrame, tokens: str, slice_turns: int
) -> DataFrame:
    """The id is wrapped in a struct, so that null joins like a value."""
    return conversations.selectExpr(
        "struct(conv_id) AS conv",
        f"coalesce(turn div {slice_turns}, {2**63 - 1}) AS slice",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"{_MARKER_TOKENS}L + greatest({tokens}, 0) AS tokens",
    )


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn as a formatted `block`, with its `place`, and the tokens and characters before it.

    Tokens are counted from the end of the conversation's `system` block. `fixed_tokens` is what that and the
    begin marker take of every window.
    """
    order = ("turn IS NULL", "turn", "role", "text", "tokens")
    earlier = over(_SLICE_KEY, order, ROWS_BEFORE_CURRENT)
    whole = over(_SLICE_KEY, order, ALL_PARTITION_ROWS)
    before = {
        name: f"nvl({name}_before, 0) + nvl(sum({term}) {earlier}, 0)"
        for name, term in _SUM_EXPRS.items()
    }
    first = f"first(IF(role = 'system', struct(tokens, block), NULL)) {whole}"
    return (
        _with_formatted_turns(turns)
        .selectExpr(
            "* EXCEPT (turn, role, text, body, n_places, opening)",
            *(
                f"{before[name]} AS {column}"
                for name, column in zip(_SUM_EXPRS, ("place", "start", "char_start"))
            ),
            f"coalesce(n_places, count(*) {whole}) AS n_places",
            f"IF(slice_places IS NULL, {first}, opening) AS opening",
        )
        .selectExpr(
            "* EXCEPT (start, opening)",
            "start - nvl(opening.tokens, 0) AS start",
            "opening.block AS system",
            "1 + nvl(opening.tokens, 0) AS fixed_tokens",
        )
    )


def _with_formatted_turns(turns: DataFrame) -> DataFrame:
    open_role, close_role, close_turn = FALLBACK_ROLE_MARKERS
    known = " ".join(
        f"WHEN '{role}' THEN '{first}' || body || '{last}'"
        for role, (first, last) in ROLE_MARKERS.items()
    )
    block = f"CASE role {known} ELSE '{open_role}' || {escape_markers('role')} || '{close_role}' || body || '{close_turn}' END"
    return turns.selectExpr(
        "*", f"{escape_markers('text')} AS body", f"{block} AS block"
    )


def _compute_slice_offsets(turns: DataFrame) -> DataFrame:
    """For each slice of the conversations that have several: the totals before it, and the opening system turn."""
    split = prepare_lookup(
        aggregate(turns, ["conv"], "min(slice) < max(slice) AS is_split").where(
            "is_split"
        )
    )
    totals = (f"sum({term}) AS slice_{name}" for name, term in _SUM_EXPRS.items())
    first = "min(struct(turn IS NULL, turn, role, text, tokens, block)) AS first"
    slices = aggregate(
        _with_formatted_turns(turns.join(split, "conv", "left_semi")),
        _SLICE_KEY,
        *totals,
        first,
    )
    earlier = over(["conv"], ["slice"], ROWS_BEFORE_CURRENT)
    whole = over(["conv"], ["slice"], ALL_PARTITION_ROWS)
    layout = slices.selectExpr(
        *_SLICE_KEY,
        "slice_places",
        *(f"sum(slice_{name}) {earlier} AS {name}_before" for name in _SUM_EXPRS),
        f"sum(slice_places) {whole} AS n_places",
        f"first(IF(first.role = 'system', struct(first.tokens, first.block), NULL)) {whole} AS opening",
    )
    return prepare_lookup(layout)


def _build_window_fragments(placed: DataFrame) -> DataFrame:
    """The `turns` that each slice has of each window. A piece that touches no seam `is_whole`.

    `before` are the turns of the window before, and null if that may reach into another slice.
    """
    at_seam = "place = places_before OR place + 1 = nullif(nvl(places_before, 0) + slice_places, n_places)"
    pieces = aggregate(
        placed,
        (*_WINDOW_KEY, "slice"),
        "sort_array(collect_list(struct(place, start, char_start, block))) AS turns",
        "min(place) AS first_turn",
        "max(start + tokens) AS span_end",
        f"count_if({at_seam}) = 0 AS is_whole",
        *_SHARED_AGGREGATES,
    )
    before = f"IF(first_turn = 0, array(), lag(IF(is_whole, turns, NULL)) {over(_SLICE_KEY, ['first_turn'])}) AS before"
    return pieces.selectExpr("* EXCEPT (slice)", before)


def _merge_window_fragments(pieces: DataFrame) -> DataFrame:
    """The windows that one slice cannot finish: their pieces put together, and joined with the window before."""
    spans = aggregate(
        pieces.where(f"NOT ({_IS_SLICE_LOCAL})"),
        _WINDOW_KEY,
        "sort_array(flatten(collect_list(turns))) AS turns",
        "min(first_turn) AS first_turn",
        "max(span_end) AS span_end",
        "min_by(before, first_turn) AS before",
        *_SHARED_AGGREGATES,
    )
    ends = spans.selectExpr(
        "conv", "first_turn + size(turns) AS first_turn", "turns AS handed"
    )
    return spans.join(ends, ["conv", "first_turn"], "left").selectExpr(
        "* EXCEPT (before, handed)", "coalesce(before, handed) AS before"
    )


def _render_windows(
    windows: DataFrame, budget: int, loss_on_end_marker: bool
) -> DataFrame:
    opener, closer = ROLE_MARKERS["assistant"]
    span = f"""struct(
        CAST(head_length + t.char_start - shown[0].char_start + {len(opener)} AS INT) AS start,
        length(t.block) - {len(opener) + (0 if loss_on_end_marker else len(closer))} AS length)"""
    return (
        windows.selectExpr(
            "*",
            f"'{BOS_TOKEN}' || if(repeats_system, system, '') AS head",
            "if(repeats_system, fixed_tokens, 1) + span_end - shown[0].start AS n_tokens",
        )
        .selectExpr("*", "length(head) AS head_length")
        .selectExpr(
            "conv.conv_id",
            "first_turn",
            "size(turns) AS n_turns",
            "size(shown) - size(turns) + CAST(repeats_system AS INT) AS n_repeated",
            "first_turn + size(turns) = n_places AS is_last",
            "n_tokens",
            f"n_tokens > {budget} AS over_budget",
            "head || concat_ws('', shown.block) AS text",
            f"transform(filter(turns, t -> startswith(t.block, '{opener}')), t -> {span}) AS loss_spans",
        )
    )
