import re
from collections import defaultdict
from random import Random

import pytest

from chartlake.llm import plans
from chartlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, with_extra_columns
from tests.llm.sql import run_corpus_sql


def deduplicate_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256(
                content.encode()
            )


def generate_rows_with_duplicates():
    rng = Random(1)
    return [
        (n, "".join(rng.choices("ab é\n", k=rng.randrange(6)))) for n in range(100, 900)
    ]


def test_keeps_longest_text_then_smallest_id(spark):
    rows = [(1, "ab"), (5, "a b"), (4, "a\nb"), (2, "Ab"), (3, "a\N{NO-BREAK SPACE}b")]
    actual = find_exact_duplicates(documents(spark, rows)).drop("digest").collect()
    assert sorted(map(tuple, actual)) == [
        (1, 4, 3, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 3, True),
        (5, 4, 3, False),
    ]


@pytest.mark.parametrize("salts", [1, 3, 256])
def test_duplicates_match_brute_force_on_edge_cases(shuffling_spark, salts):
    rows = EDGE_CASE_ROWS + generate_rows_with_duplicates()
    df = with_extra_columns(
        documents(shuffling_spark, rows, 7), "digest", "salt", "kept"
    )
    assert sort_rows(find_exact_duplicates(df, salts).collect()) == sort_rows(
        deduplicate_brute_force(rows)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = EDGE_CASE_ROWS + generate_rows_with_duplicates()
    actual_df = find_exact_duplicates(
        documents(spark, rows, 7), 3, digest=lambda content: str(len(content) % 2)
    )
    expected = (row[:4] for row in deduplicate_brute_force(rows))
    assert sort_rows(actual_df.drop("digest").collect()) == sort_rows(expected)


def test_duplicates_match_brute_force_on_skewed_data(shuffling_spark):
    rows = [(n, "same" + " " * (n % 5) if n % 4 else f"own {n}") for n in range(30_000)]
    actual = find_exact_duplicates(documents(shuffling_spark, rows, 8)).collect()
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(rows))


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(shuffling_spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "ab"),
        (1, "c"),
        (None, "d"),
        (2, None),
        (3, " "),
    ]
    df = with_extra_columns(documents(shuffling_spark, rows), "row_key", "won")
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        [(1, "a b"), (1, "c"), (None, "d"), (3, " ")]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, sample_dir):
    actual = plans.report_exact_duplicates(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        run_corpus_sql(sample_dir, plans.EXACT_COPIES_SQL)
    )
