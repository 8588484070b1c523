"""Tests for which variants of a benchmark item are detected as leaks. All questions are synthetic."""

import pytest
from pyspark.sql.functions import lit

from spindlewatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_matching_windows,
    with_template,
)
from tests.llm.support import (
    BENCHMARK,
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the mill and {1} walks {3} {4} to the lake. "
    "How much farther than {1} does {0} walk if the {2} {4} are all uphill?"
)
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7.5, "km")
INCONSISTENT_QUESTION = (
    QUESTION_TEMPLATE.format("Mei", "Mei", 3, 4, "feet")
    .replace("than Mei", "than Ida")
    .replace("the 3 feet", "the 8 days")
)
PASSAGE = generate_text("passage", 60, line_words=60)
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, "why is the straße wet"),
    (4, "1 2 3 4 5 6 7 8 9"),
    (5, ""),
]
ITEMS += [
    (6, None),
    (7, "too short"),
    (None, "an item that lost its number somewhere along the way"),
]
ITEMS += [
    (8, "Which Of These Rivers Flows Through The Old Town"),
    (9, "小猫为什么每天都在桥下睡觉"),
]

# (text, expected leaked item IDs, whether the leak is reparameterised)
CASES = [
    (QUESTION, [1], False),
    (QUESTION.upper(), [1], False),
    (QUESTION.lower().replace(" ", " ,\n "), [1], False),
    (QUESTION_TEMPLATE.format("Mei", "Élodie", "1,200", "nine", "miles"), [1], True),
    (
        f"{QUESTION_TEMPLATE.format('Mei', 'Omar', 3, 4, 'feet')} {QUESTION_TEMPLATE.format('Omar', 'Ida', 5, 6, 'm')}",
        [1],
        True,
    ),
    (f"{QUESTION} {generate_text('between', 30_000)} {PASSAGE}", [1, 2], False),
    (" ".join(PASSAGE.split()[20:33]), [2], False),
    (" ".join([*PASSAGE.split()[:9], "inserted", *PASSAGE.split()[9:18]]), [2], False),
    ("WHY IS THE STRASSE WET", [3], False),
    (" ".join(PASSAGE.split()[20:32]), [], False),
    (
        "1 2 3 4 5 6 7 8 9: Which Of These Rivers Flows Through The Old Town?",
        [4, 8],
        False,
    ),
    ("请问小猫为什么每天都在桥下睡觉呢", [9], False),
    (
        "9 8 7 6 5 4 3 2 1 too short. Another Headline With Just As Many Words In It",
        [],
        False,
    ),
    (INCONSISTENT_QUESTION, [], False),
]


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    df = spark.sql(
        "SELECT 'Zoë pays $1,200.50 for two KG of tea by the pound, IN A DAY' AS text"
    )
    expected = (
        "<name> pays <unit> <number> for <number> <unit> of tea by the pound in a day"
    )
    assert with_template(df).first().template == expected.split()


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_flags_leaks_without_false_positives(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        document(n, f"{generate_text(n, 40)} {text} {generate_text(-n, 40)}")
        for n, (text, *_) in enumerate(CASES)
    ]
    rows += [
        rows[0],
        document(0, "same id, other text"),
        document(None, dict(ITEMS)[None]),
        *edge_case_documents(),
    ]
    flagged = flag_contaminated(
        create_test_df(spark, rows), create_test_df(spark, ITEMS, BENCHMARK)
    )

    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(CASES)
    ]
    expected += [expected[0], (None, True, [], False)]
    expected += [
        (row[0], False, [], False) for row in [rows[0], *edge_case_documents()]
    ]
    assert sorted_tuples(
        flagged, "doc_id", "contaminated", "item_ids", "reparameterised"
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_detects_reparameterised_items_that_are_mostly_placeholders(request, session):
    spark = request.getfixturevalue(session)
    # The questions and their variants are synthetic.
    race_template = (
        "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?"
    )
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 40))) for start in (100, 500)
    )
    variant_pairs = [
        (
            race_template.format("Alice", "60 km", 2, "Bob", "90 km", 4),
            race_template.format("Mei", "50 miles", 3, "Omar", "70 miles", 5),
        ),
        (f"find the median of {numbers}", f"find the median of {other_numbers}"),
        (f"{numbers} add up to what", f"{other_numbers} add up to what"),
        (
            "Alice has 3 kg, Bob 5 kg, Eve 9 kg. Who wins?",
            "Mei has 4 lb, Omar 6 lb, Ida 2 lb. Who wins?",
        ),
        ("What is 12 times 7?", "What is 3 times 9?"),
        ("Who is Ada Lovelace?", "Who is Mei Omar?"),
        (
            "Ann pays Ben 5, Ben pays Ann 5, Ann pays Ben 5",
            "Mei pays Ida 7, Ida pays Mei 7, Mei pays Ida 7",
        ),
    ]
    hard_negatives = [
        other_numbers,
        "This is New York",
        "Mei pays Ida 7, Omar pays Eve 8, Zoë pays Bob 9",
    ]
    texts = [variant for _, variant in variant_pairs] + hard_negatives
    rows = [
        document(n, body)
        for n, text in enumerate(texts)
        for body in (text, f"{generate_text(n, 20)} 1 {text} 2 so")
    ]
    benchmark = create_test_df(
        spark, [(n, item) for n, (item, _) in enumerate(variant_pairs)], BENCHMARK
    )

    leaks = find_leaks(create_test_df(spark, rows), benchmark)
    expected = [
        (n, n, num_tokens, start)
        for n, num_tokens in enumerate([18, 44, 44, 12, 5, 4, 12])
        for start in (0, 21)
    ]
    assert sorted_tuples(
        leaks, "doc_id", "item_id", "matched_tokens", "first_token"
    ) == sorted_tuples(expected)


def test_common_phrase_extends_matches_but_does_not_match_alone(spark):
    common_prefix = "which of the following is the best way to say"
    items = [(n, f"{common_prefix} {generate_text(n, 30)}") for n in range(40)]
    items += [
        (100 + n, QUESTION_TEMPLATE.format("Mei", "Omar", n, 99, "km"))
        for n in range(12)
    ]
    benchmark = create_test_df(spark, items, BENCHMARK)
    clean_docs = [
        document(n, f"{common_prefix} hello {generate_text(500 + n, 20)}")
        for n in range(50)
    ]
    assert (
        find_matching_windows(
            create_test_df(spark, clean_docs), benchmark, 8, lit(13)
        ).count()
        == 0
    )

    excerpts = [
        document(1000 + length, " ".join(items[7][1].split()[:length]))
        for length in (12, 13)
    ]
    leaks = find_leaks(
        create_test_df(spark, [*clean_docs, *excerpts, document(2000, QUESTION)]),
        benchmark,
    )
    variant_leaks = [(2000, 100 + n, len(QUESTION.split())) for n in range(12)]
    assert sorted_tuples(leaks, "doc_id", "item_id", "matched_tokens") == [
        (1013, 7, 13),
        *variant_leaks,
    ]


def test_drop_contaminated_preserves_columns_and_handles_empty_tables(spark):
    documents = create_test_df(
        spark, [document(1, QUESTION), document(1, "clean"), document(2, None)]
    )
    benchmark = create_test_df(spark, ITEMS, BENCHMARK)

    assert sorted_tuples(drop_contaminated(documents, benchmark)) == sorted_tuples(
        documents.filter("n_chars IS NULL OR n_chars = 5")
    )
    assert (
        drop_contaminated(documents, create_test_df(spark, [], BENCHMARK)).count() == 3
    )
    assert flag_contaminated(create_test_df(spark, []), benchmark).count() == 0
