"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only built-in functions.

Both sides are normalised to templates that replace those three token types with typed placeholders ("slots").
Template windows are joined on their hashes, and windows with the same offset between document and item form an
alignment. An alignment counts if its slots map consistently: each item value maps to a single document value, and
distinct names stay distinct.

A window that is mostly slots is joined on its literal words. Its template is also joined, after being widened in
either direction until it contains four plain (non-slot) words, or to the whole item if the item has fewer.

A common phrase, such as "which of the following is the best", may start thousands of items and occur in millions of
documents. When such phrases are too short to be a leak on their own, they are joined only for the document-item
pairs that already match on another window. This introduces no false negatives.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    concat,
    countDistinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    transform,
    upper,
    when,
)

from spindlewatch.llm.corpus import ROW_KEY, row_key, drop_rejected
from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.sources.storage import materialize, store

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_ITEM_SHARE = 0.5
MIN_SLOT_CONSISTENCY = 0.8

# A token is a word, a number with its separators, a currency, percent or degree sign, or one kana or ideograph.
_TOKEN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9fff]]+|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%°\u3040-\u9fff]"
)
_NAME = r"^\p{Lu}\p{M}*\p{Ll}"
# Signs always count as units; words count as units only when they follow a number.
_UNIT_SIGNS = "$ € £ ¥ ₹ % °".split()
_UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    ms s second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees
""".split()
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
# With fewer plain words (e.g. a row of numbers), a window's template would match any text of the same shape.
_MIN_PLAIN_WORDS = 4
# Maximum size of the Bloom prefilter in 64-bit words (16 MB as a table), regardless of benchmark size.
_PREFILTER_BITMAP_WORDS = 1 << 20
# A window found in more items than this is a common phrase. Affects only the query plan, never the result.
_COMMON_PHRASE_ITEMS = 8
_ITEM_KEY = ["item_hash", "item_tokens"]


def _is_number(word: Column) -> Column:
    return F.ascii(word).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS)


def _normalise_token(word: Column, position: Column) -> Column:
    token = col("tokens")[position]
    is_unit = word.isin(_UNIT_SIGNS + _UNIT_WORDS) & (
        word.isin(_UNIT_SIGNS) | _is_number(get("words", position - 1))
    )
    return (
        when(_is_number(word), "<number>")
        .when(is_unit, "<unit>")
        .when((token != word) & token.rlike(_NAME), "<name>")
        .otherwise(word)
    )


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with three parallel arrays: ``words`` (lowercased tokens), ``template`` and ``is_slot``.

    Every capitalised word is treated as a name, since a name may start a sentence.
    """
    tokens = texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    template = words.withColumn("template", transform("words", _normalise_token)).drop(
        "text", "tokens"
    )
    return template.withColumn(
        "is_slot", transform("template", lambda kind: kind.startswith("<"))
    )


def _with_plain_positions(templates: DataFrame) -> DataFrame:
    """Add ``plain``: the positions of the plain words, with -1 and the token count as sentinels at either end."""
    positions = (
        "array_remove(transform(is_slot, (slot, place) -> if(slot, -1, place)), -1)"
    )
    return templates.withColumn(
        "plain", expr(f"concat(array(-1), {positions}, array(size(template)))")
    )


def _span_expr(start: str, end: str) -> str:
    """Build SQL for a single widened window from ``start`` (inclusive) to ``end`` (exclusive)."""
    return f"struct({end} - ({start}) AS width, {start} AS first_start, {start} AS last_start, true AS is_widened)"


def _widened_spans_expr(window: int, max_width: int | str) -> str:
    """Build SQL for spans longer than ``window`` that have just enough plain words and start or end with one."""
    before, first, last, after = (
        f"get(plain, n + {step})"
        for step in (-1, 0, _MIN_PLAIN_WORDS - 1, _MIN_PLAIN_WORDS)
    )
    sparse_indices = (
        f"filter(sequence(1, size(plain) - 1), n -> {after} - {before} - 1 > {window})"
    )
    starts = f"sequence({before} + 1, {first})"
    ends = f"array_remove(sequence({last} + 1, {after}), {last} + 1)"
    widened_right = (
        f"transform({starts}, place -> {_span_expr('place', f'{last} + 1')})"
    )
    widened_left = f"transform({ends}, place -> {_span_expr(first, 'place')})"
    spans = f"flatten(transform({sparse_indices}, n -> concat({widened_right}, {widened_left})))"
    return (
        f"filter({spans}, span -> span.width > {window} AND span.width <= {max_width})"
    )


def _whole_item_spans_expr(shapes: list[Row]) -> str:
    """Build SQL for spans that match the ``width``, ``plain_words`` and ``leading_slots`` of any of ``shapes``."""
    structs = ", ".join(
        f"struct({width} AS width, {n_plain} AS held, {lead} AS lead)"
        for width, n_plain, lead in shapes
    )
    start = "plain[n] - shape.lead"
    end = "plain[n] - shape.lead + shape.width"
    max_width = (
        f"plain[least(n + {_MIN_PLAIN_WORDS}, size(plain)) - 1] - plain[n - 1] - 1"
    )
    sparse_indices = f"filter(sequence(1, size(plain) - 1), n -> {max_width} >= {min(shape.width for shape in shapes)})"
    end_in_range = f"{end} > get(plain, n + shape.held - 1) AND {end} <= get(plain, n + shape.held)"
    matching_shapes = (
        f"filter(array({structs}), shape -> {start} > plain[n - 1] AND {end_in_range})"
    )
    return f"flatten(transform({sparse_indices}, n -> transform({matching_shapes}, shape -> {_span_expr(start, end)})))"


def _explode_windows(
    templates: DataFrame, start: str, widths: list[int | str], spans: list[str]
) -> DataFrame:
    """Explode to one row per window of ``widths`` and ``spans``, with ``start``, ``width`` and ``is_widened``."""
    sliding_spans = ", ".join(
        f"struct({width} AS width, 0 AS first_start, size(template) - {width} AS last_start, false AS is_widened)"
        for width in widths
    )
    # Compute the spans in a separate column: a lambda inside a generator would copy the text for every window.
    with_spans = _with_plain_positions(templates).withColumn(
        "spans", concat(*map(expr, spans))
    )
    exploded = with_spans.selectExpr(
        "*", f"inline(concat(array({sliding_spans}), spans))"
    )
    return exploded.withColumn(
        start,
        explode(when(col("last_start") >= 0, sequence("first_start", "last_start"))),
    )


def _plain_word_count_expr(start: str) -> str:
    return f"size(array_remove(slice(is_slot, {start} + 1, width), true))"


def _window_hash_expr(start: str) -> str:
    """Build SQL that hashes a window's template, or its literal words if it is mostly slots and not widened."""
    hashes = (
        f"xxhash64(slice({name}, {start} + 1, width))" for name in ("template", "words")
    )
    return f"if(is_widened OR {_plain_word_count_expr(start)} >= {_MIN_PLAIN_WORDS}, {', '.join(hashes)}) AS window_hash"


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows in original, lower and upper case; in the latter two, names look like plain words."""
    case_variants = array_distinct(array("text", lower("text"), upper("text")))
    items = benchmark.select(
        "item_id",
        *alias_columns(
            item_hash="xxhash64(item_id, text)", text=explode(case_variants)
        ),
    )
    width = f"least(size(template), {window})"
    eligible_items = with_template(items).filter(f"{width} >= {_MIN_PLAIN_WORDS}")
    has_few_words = f"size(plain) - 2 BETWEEN 1 AND {_MIN_PLAIN_WORDS - 1}"
    whole_item_span = (
        f"if({has_few_words}, array({_span_expr('0', 'size(template)')}), array())"
    )
    spans = [_widened_spans_expr(window, "size(template)"), whole_item_span]
    windows = _explode_windows(eligible_items, "item_start", [width], spans).selectExpr(
        "item_id",
        "item_hash",
        "size(template) AS item_tokens",
        "item_start",
        "slice(words, item_start + 1, width) AS item_words",
        "slice(template, item_start + 1, width) AS kinds",
        _window_hash_expr("item_start"),
        "width",
        "is_widened",
        f"{_plain_word_count_expr('item_start')} AS plain_words",
        "plain[1] AS leading_slots",
    )
    return windows.distinct()


def _document_windows(
    documents: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return each document's windows in every width and shape that could match an item window."""
    is_whole_item = f"is_widened AND plain_words < {_MIN_PLAIN_WORDS}"
    widths, max_width, shapes = item_windows.selectExpr(
        "collect_set(width) FILTER (WHERE NOT is_widened)",
        "coalesce(max(width), 0)",
        f"collect_set(struct(width, plain_words, leading_slots)) FILTER (WHERE {is_whole_item})",
    ).first()
    spans = [_widened_spans_expr(window, max_width)]
    if shapes:
        spans.append(_whole_item_spans_expr(shapes))
    templates = with_template(documents.select(*row_key(), "doc_id", "text"))
    return _explode_windows(templates, "doc_start", widths, spans).selectExpr(
        *ROW_KEY,
        "doc_id",
        "doc_start",
        "slice(words, doc_start + 1, width) AS doc_words",
        _window_hash_expr("doc_start"),
    )


def _prefilter_windows(
    document_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Drop most unmatched windows with a Bloom filter (no false negatives) before they are stored or shuffled."""
    word = pmod("window_hash", lit(_PREFILTER_BITMAP_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window_hash, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = item_windows.groupBy(word.alias("screen_word")).agg(
        bit_or(mask).alias("screen_bits")
    )
    might_match = (word == col("screen_word")) & (
        mask.bitwiseAND(col("screen_bits")) == mask
    )
    # A semi join would be pushed down below the window hash and recompute it for every reference.
    return document_windows.join(broadcast(bloom_filter), might_match).drop(
        *bloom_filter.columns
    )


def _find_common_phrases(item_windows: DataFrame, leak_threshold: Column) -> DataFrame:
    """Return windows shared by many items, for items where together they cover under ``leak_threshold`` tokens."""
    item_counts = item_windows.groupBy("window_hash").agg(
        countDistinct("item_hash").alias("items")
    )
    frequent_hashes = item_counts.filter(col("items") > _COMMON_PHRASE_ITEMS).select(
        "window_hash"
    )
    shared = Lookup(frequent_hashes, ["window_hash"]).attach_to(item_windows)
    tokens = shared.selectExpr(
        *_ITEM_KEY,
        "explode(sequence(item_start, item_start + size(kinds) - 1)) AS position",
    )
    coverage = tokens.groupBy(*_ITEM_KEY).agg(
        countDistinct("position").alias("covered")
    )
    return shared.join(
        coverage.filter(col("covered") < leak_threshold), _ITEM_KEY, "semi"
    )


def find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, window: int, leak_threshold: Column
) -> DataFrame:
    """Return matching document and item windows, complete for pairs where they can cover ``leak_threshold`` tokens.

    The documents are scanned once, regardless of benchmark size.
    """
    item_windows = materialize(_item_windows(benchmark, window))
    doc_windows = store(
        _prefilter_windows(
            _document_windows(documents, item_windows, window), item_windows
        )
    )

    common_phrases = Lookup(
        _find_common_phrases(item_windows, leak_threshold), _ITEM_KEY
    )
    selective = Lookup(
        item_windows.join(common_phrases.rows, [*_ITEM_KEY, "window_hash"], "anti"),
        ["window_hash"],
    )
    hits = selective.attach_to(doc_windows)
    phrase_candidates = common_phrases.attach_to(
        hits.select(*ROW_KEY, *_ITEM_KEY).distinct()
    )
    # Force a sort-merge join: overlapping windows compress so well that their stored size could trigger a broadcast.
    return hits.unionByName(
        phrase_candidates.join(doc_windows.hint("merge"), [*ROW_KEY, "window_hash"])
    )


def _aggregate_alignments(hits: DataFrame, pair_key: list[str]) -> DataFrame:
    """Aggregate the covered item positions and slot mappings per document, item and offset.

    The data collected per alignment is bounded by the item's length. Alignments that have few plain words and
    consist mostly of changed names are dropped: "This is New York" is not a copy of "Who is Ada Lovelace".
    """
    tokens = hits.selectExpr(
        *pair_key,
        "doc_start - item_start AS shift",
        "item_start",
        "posexplode(arrays_zip(kinds, item_words, doc_words)) AS (step, token)",
    ).selectExpr(*pair_key, "shift", "item_start + step AS position", "token.*")
    slot = "struct(position, kinds AS kind, item_words AS old, doc_words AS new)"
    alignments = tokens.groupBy(*pair_key, "shift").agg(
        *alias_columns(
            positions="collect_set(position)",
            slots=f"collect_set({slot}) FILTER (WHERE startswith(kinds, '<'))",
        )
    )

    def count_distinct(slots: str, *fields: str) -> str:
        return f"size(array_distinct(transform({slots}, s -> struct(s.kind, {', '.join(fields)}))))"

    names = "filter(slots, s -> s.kind = '<name>')"
    split_values = f"{count_distinct('slots', 's.old', 's.new')} - {count_distinct('slots', 's.old')}"
    merged_names = (
        f"{count_distinct(names, 's.old', 's.new')} - {count_distinct(names, 's.new')}"
    )
    has_enough_words = f"size(positions) - size(slots) >= {_MIN_PLAIN_WORDS}"
    changed_names = f"size(filter({names}, s -> s.old != s.new))"
    return alignments.filter(
        f"{has_enough_words} OR 2 * {changed_names} <= size(positions)"
    ).selectExpr(
        *pair_key,
        "positions",
        "shift + array_min(positions) AS first_token",
        "size(filter(slots, s -> s.old != s.new)) AS changed_slots",
        f"1 - ({split_values} + {merged_names}) / greatest(size(slots), 1) AS slot_consistency",
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
    min_share: float = MIN_ITEM_SHARE,
    min_consistency: float = MIN_SLOT_CONSISTENCY,
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``text``), matching anywhere in texts of any length.

    An item has leaked if consistent alignments cover at least ``min_tokens`` or ``min_share`` of its tokens.
    Output columns are ``ROW_KEY``, ``doc_id``, ``item_id``, ``item_tokens``, ``matched_tokens``, ``first_token``
    (position in the document), ``changed_slots`` (0 for a verbatim copy) and ``slot_consistency``.

    Items shorter than ``window`` must match in full, as must items with under four plain words whose values were
    changed. Items with only slots must match verbatim. Null or empty texts and items with fewer than four tokens
    never match. Duplicate rows count once, null ids are preserved, and other columns are ignored. The result is
    empty if either input is empty.
    """
    leak_threshold = least(lit(min_tokens), col("item_tokens") * min_share)
    hits = find_matching_windows(documents, benchmark, window, leak_threshold)

    pair_key = [*ROW_KEY, "doc_id", "item_id", *_ITEM_KEY]
    consistent = _aggregate_alignments(hits, pair_key).filter(
        col("slot_consistency") >= min_consistency
    )
    positions_by_pair = consistent.withColumn("position", explode("positions")).groupBy(
        *pair_key
    )
    matches = positions_by_pair.agg(
        *alias_columns(
            matched_tokens="size(collect_set(position))",
            first_token="min(first_token)",
            changed_slots="max(changed_slots)",
            slot_consistency="min(slot_consistency)",
        )
    )
    return matches.filter(col("matched_tokens") >= leak_threshold).drop("item_hash")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Summarise ``find_leaks`` per input row: ``doc_id``, ``contaminated``, the leaked ``item_ids``, the
    ``matched_tokens`` of the longest leak, and ``reparameterised`` (whether any leak has changed slot values).
    """
    leaks = find_leaks(documents, benchmark, **thresholds).groupBy(*ROW_KEY)
    summary = leaks.agg(
        *alias_columns(
            items="sort_array(collect_set(item_id))",
            longest="max(matched_tokens)",
            changes="max(changed_slots)",
        )
    )
    return (
        documents.select(*row_key(), "doc_id")
        .join(materialize(summary), ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "longest IS NOT NULL AS contaminated",
            "coalesce(items, array()) AS item_ids",
            "bigint(coalesce(longest, 0)) AS matched_tokens",
            "coalesce(changes > 0, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, preserving all columns."""
    return drop_rejected(documents, find_leaks(documents, benchmark, **thresholds))
