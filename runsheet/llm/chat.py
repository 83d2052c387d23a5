"""Conversations as training windows within a token budget, in built-in functions only.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts a backslash
follows every ``<`` that precedes ``|`` or a backslash, so no text can spell a control string and
every text can be recovered.
"""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, let, literal
from runsheet.operators.joins import prepare_for_skew_join

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
HISTORY_TURNS = 4
BLOCK_TURNS = 1024

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Subword tokenizers spend about one token on four letters, and one on any other visible character.
ESTIMATED_TOKENS = r"regexp_count(text, '[\\p{IsLatin}0-9]{1,4}|\\S')"
# Two markers, two line breaks and the role.
TEMPLATE_TOKENS = 5

_ORDER = "turn NULLS LAST, role, text, tokens"
_BLOCK = "PARTITION BY conv_id, block"


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
    tokens: str = ESTIMATED_TOKENS,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Cut each conversation into windows of whole turns; every turn is new in exactly one.

    A later window opens with the conversation's first system turn, then repeats the last new turns
    of the window before it, within ``history_turns``, ``history_tokens`` and the ``budget``.
    ``tokens`` is a SQL expression for the tokens of a row's text, such as a column of exact counts.

    A window has ``conv_id``, its order (``block``, ``part``), ``text``, ``n_tokens``,
    ``n_repeated`` (leading turns that are only context), ``loss_spans`` (``start``, from 0, and
    ``length``, in characters, of each new assistant text) and ``over_budget``, which is true only
    if one turn does not fit beside the system turn. Nothing is truncated.

    Null roles and texts are empty. Turns are ordered by ``turn`` (null last), role and text, and
    repeated rows are separate turns. Rows without a ``conv_id`` form one conversation, and other
    columns are ignored. Every ``block_turns`` turn numbers begin a new window, which spreads a
    huge conversation over many tasks.
    """
    if not (0 <= history_tokens < budget and 0 <= history_turns <= block_turns):
        raise ValueError(
            "history must be smaller than the budget and no longer than a block"
        )
    rows = turns.selectExpr(
        "conv_id",
        f"coalesce((turn - pmod(turn, {block_turns})) DIV {block_turns}, {2**63 - 1}) AS block",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"CAST(greatest({tokens}, 0) AS LONG) + {TEMPLATE_TOKENS} AS tokens",
    )
    spans = _group_into_spans(
        _with_context(rows, history_turns, block_turns), budget, history_tokens
    )
    return _render(_with_history(spans, budget, history_tokens, history_turns), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Read windows back from their text: add the new ``turns`` and the masked ``loss_text``."""
    parts = f"split(text, {literal(_quote_regex(TURN_START))})"
    body = f"left(piece, length(piece) - {len(TURN_END)})"
    role = _unescape(r"replace(halves[0], '<\\n', '\n')")
    turn = f"named_struct('role', {role}, 'text', {_unescape('halves[1]')})"
    turn = let("halves", rf"split({body}, '\n', 2)", turn)
    masked = _unescape("substring(text, span.start + 1, span.length)")
    return windows.drop("turns", "loss_text").selectExpr(
        "*",
        f"transform(filter({parts}, (piece, at) -> at > n_repeated), piece -> {turn}) AS turns",
        f"array_join(transform(loss_spans, span -> {masked}), '') AS loss_text",
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what the windows of each conversation say and train on.

    They prove that formatting lost and repeated nothing. A digest takes a conversation as a single
    value, so unlike ``format_windows`` this check needs each conversation to fit in a row.
    """
    transcript = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    conversations = (
        parse_windows(windows)
        .selectExpr(
            "conv_id", "block", "part", "turns", "loss_text", "length(text) AS chars"
        )
        .groupBy("conv_id")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(block, part, {transcript} AS said, loss_text))) w",
                "sum(size(turns)) AS n_turns",
                "sum(length(loss_text)) AS loss_chars",
                "sum(chars) AS formatted_chars",
            )
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(w.said, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(w.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
        "CAST(size(w) AS LONG) AS n_windows",
    )


def _with_context(rows: DataFrame, history_turns: int, block_turns: int) -> DataFrame:
    """Copy the system turn and the previous block's last turns into each block, as ``context``."""
    place = "struct(turn IS NULL AS unplaced, turn, role, text, tokens, block)"
    systems = (
        rows.filter("role = 'system'")
        .groupBy("conv_id")
        .agg(*exprs(f"min({place}) AS s"))
    )
    retained = (
        prepare_for_skew_join(rows.select("conv_id", "block").distinct())
        .join(
            prepare_for_skew_join(systems.toDF("owner", "s")),
            exprs("conv_id <=> owner", "block > s.block"),
        )
        .selectExpr(
            "conv_id", "block", "s.turn", "s.role", "s.text", "s.tokens", "'system'"
        )
    )
    near_end = f"pmod(turn, {block_turns}) >= {block_turns - history_turns}"
    copies = rows.selectExpr(
        "*", f"explode(IF({near_end}, array(0, 1), array(0))) AS ahead"
    )
    own = copies.selectExpr(
        *("conv_id", "block + ahead AS block", "turn", "role", "text", "tokens"),
        "IF(ahead = 1, 'history', NULL) AS context",
    )
    return own.union(retained)


def _group_into_spans(rows: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    """Gather the turns of each block into spans, by the prefix sums of their tokens.

    The first span takes the turns that end within the budget. After it, the sums are cut into
    strides that leave room for the system turn and history, and a turn goes where it ends. One
    that reaches further back from its stride than the room for history is a span of its own.
    """
    ordered = f"{_BLOCK} ORDER BY context DESC NULLS LAST, {_ORDER}"
    whole = f"OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    earlier = f"OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    said = "struct(turn, role, text, tokens)"
    summed = rows.selectExpr(
        *("conv_id", "block", "context", "tokens", f"{said} AS said"),
        f"row_number() OVER ({ordered}) AS place",
        f"coalesce(sum(IF(context IS NULL, tokens, 0)) {earlier}, 0) AS before",
        f"first(IF(role = 'system', {said}, NULL), true) {earlier} AS system",
        f"coalesce(first(IF(role = 'system', tokens, NULL), true) {whole}, 0) AS reserve",
        f"count(context) {whole} > 0 AS continues",
    )
    stride = f"greatest({budget - history_tokens} - reserve, 1)"
    beyond = f"(before - IF(continues, {stride}, {budget}))"
    cell = f"greatest(({beyond} + tokens + {stride} - 1) DIV {stride}, 0)"
    alone = f"{cell} > 0 AND {beyond} < ({cell} - 1) * {stride} - {history_tokens}"
    span = f"IF(context IS NULL, 2 * {cell} - CAST({alone} AS INT), -1) AS span"
    return (
        summed.filter("context IS DISTINCT FROM 'system'")
        .groupBy(*exprs("conv_id", "block", span))
        .agg(
            *exprs(
                "sort_array(collect_list(struct(place, said))).said AS fresh",
                "min_by(system, place) AS system",
            )
        )
    )


def _with_history(
    spans: DataFrame, budget: int, history_tokens: int, history_turns: int
) -> DataFrame:
    """Put the ``repeated`` turns beside each span's ``fresh`` ones."""
    in_order = f"OVER ({_BLOCK} ORDER BY span)"
    latest = f"slice(reverse(fresh), 1, {history_turns})"
    windows = spans.selectExpr(
        "*",
        f"coalesce(lag({latest}) {in_order}, array()) AS latest",
        f"count_if(span >= 0) {in_order} - 1 AS part",
    ).filter("span >= 0")
    room = f"least({history_tokens}, {budget} - coalesce(system.tokens, 0) - {_sum_tokens('fresh')})"
    fits = f"{_sum_tokens('slice(latest, 1, back + 1)')} <= {room}"
    history = (
        f"reverse(filter(latest, (t, back) -> {fits} AND t IS DISTINCT FROM system))"
    )
    repeated = f"concat(array_compact(array(system)), {history}) AS repeated"
    return windows.selectExpr("conv_id", "block", "part", repeated, "fresh")


def _render(windows: DataFrame, budget: int) -> DataFrame:
    role = rf"replace({_escape('t.role')}, '\n', '<\\n')"
    pieces = rf"""transform(concat(repeated, fresh), (t, at) -> named_struct(
        'head', concat({literal(TURN_START)}, {role}, '\n'),
        'body', {_escape("t.text")},
        'target', t.role = 'assistant' AND at >= size(repeated)))"""
    span = (
        "named_struct('start', seen.chars + length(p.head), 'length', length(p.body))"
    )
    loss_spans = f"""aggregate(
        pieces,
        named_struct('chars', 0, 'spans', CAST(array() AS ARRAY<STRUCT<start: INT, length: INT>>)),
        (seen, p) -> named_struct(
            'chars', seen.chars + length(p.head) + length(p.body) + {len(TURN_END)},
            'spans', IF(p.target, array_append(seen.spans, {span}), seen.spans)),
        seen -> seen.spans)"""
    text = f"array_join(transform(pieces, p -> concat(p.head, p.body, {literal(TURN_END)})), '')"
    return windows.selectExpr(
        "*",
        f"{pieces} AS pieces",
        f"{_sum_tokens('concat(repeated, fresh)')} AS n_tokens",
    ).selectExpr(
        *("conv_id", "block", "part", f"{text} AS text", "n_tokens"),
        "size(repeated) AS n_repeated",
        f"{loss_spans} AS loss_spans",
        f"n_tokens > {budget} AS over_budget",
    )


def _sum_tokens(turns: str) -> str:
    return f"aggregate({turns}, 0L, (sum, one) -> sum + one.tokens)"


def _escape(text: str) -> str:
    return rf"replace(replace({text}, '<\\', '<\\\\'), '<|', '<\\|')"


def _unescape(text: str) -> str:
    return rf"replace({text}, '<\\', '<')"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
